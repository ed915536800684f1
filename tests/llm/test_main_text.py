"""Small pages made up for the tests."""

from ridewait.llm.main_text import Weights, main_text

PLAIN = Weights({}, 1.0)


def test_an_empty_svg_hides_nothing():
    story = "A long story about a river and the people who live on its banks"
    for after in ("", "<p>Go <svg><path d='M0'/></svg> on</p>"):
        page = f'<body><svg class="icon" title="a > b"/><article><p>{story} <svg/>today</p></article>{after}</body>'
        assert main_text(page, PLAIN).startswith(f"{story} today")


def test_sections_around_an_advert_stay():
    intro, body, end = ("first words " * 20).strip(), ("many more words " * 60).strip(), "the last words"
    advert = f"<aside>{'buy this now ' * 30}</aside>"
    page = (f"<nav>Home</nav><article><h1>Title</h1><section class=intro>{intro}</section>{advert}"
            f"<section class=body>{body}</section>{advert}<section class=end>{end}</section></article><p>Imprint</p>")
    assert main_text(page, PLAIN).split("\n\n") == ["Title", intro, body, end]
