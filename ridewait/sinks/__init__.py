"""Writers: versioned table snapshots, serving hashes, clock channel."""
