from ridewait.cli import main

main()
