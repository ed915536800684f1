"""Texts, pages and codes made up for the tests."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridewait.llm import bpe
from ridewait.llm.bpe import check_tokens, encode_documents, encoder
from ridewait.llm.hamming import nearest_codes
from ridewait.llm.main_text import best_region, learn_weights, main_text
from ridewait.llm.token_files import TokenReader, TokenWriter, read_token_files, write_token_files
from ridewait.llm.warc import normalise_archives, read_archives, write_archives

PARTS = ["a", "é", "the", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "1", "٣", "!", "'s", "'ll", "ß", "漢字", "😀", "́",
         "<|endoftext|>", "Ⅷ", "É", "İ", "Ÿ", "×", "Word't", "\x00", "​", "ing", "tion", "=="]


def odd_texts(n=400):
    chosen = random.Random(8)
    return [None, "", " ", "a" * 3000, " " * 3000] + ["".join(chosen.choices(PARTS, k=chosen.randrange(60))) for _ in range(n)]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_tokenizers_library(spark):
    path, texts = tokenizer_file("byte_bpe_50k.json"), odd_texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in check_tokens(docs, path).collect()}
    ids = {r.doc_id: r.ids for r in encode_documents(docs, path).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(want, skip_special_tokens=False)
        assert ids[i] == want and encoder(path).decode(want) == decoded
        assert found[i].n_tokens == len(want)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_bpe_remembers_a_bounded_number_of_words(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    monkeypatch.setattr(bpe, "_WORDS", 50)
    monkeypatch.setattr(bpe, "_PAIRS", 40)
    one, library = bpe.BytePairEncoder(path), Tokenizer.from_file(path)
    for text in odd_texts()[1:]:
        assert one.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert max(len(one._known), len(one._older)) <= 50 and len(one._fits) <= 40


def test_token_files_equal_the_tokenizers_library(spark, tmp_path):
    path, texts = tokenizer_file("word_bpe_49k.json"), odd_texts()
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)][::-1], "doc_id long, text string")
    found = read_token_files(write_token_files(docs, path, str(tmp_path / "tokens"))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_file_round_trip_over_chunks(tmp_path):
    from ridewait.llm.files import new_file, open_random
    counts = [0, 5, 70_000, 0, 140_000, 1]
    ids = np.random.default_rng(0).integers(0, 2**32, sum(counts), dtype=np.uint32)
    with new_file(str(tmp_path / "ids.bin")) as file:
        writer = TokenWriter(file)
        writer.add(ids[:5], counts[:2])
        writer.add(ids[5:], counts[2:])
        writer.close()
    with open_random(str(tmp_path / "ids.bin")) as file:
        back = list(TokenReader(file).documents())
    assert [len(b) for b in back] == counts and np.array_equal(np.concatenate(back), ids)


def test_archives_round_trip(spark, tmp_path):
    long = "<p>né</p>\r\n\r\n" * 50
    rows = [(5, "http://a/ä b\n", long), (3, None, long), (9, "http://c", long), (1, "http://d", "short"), (2, "http://e", "short"),
            (4, "http://f", None), (6, "http://g", "\r\n\r\nWARC/1.1\r\n" * 20), (None, "http://h", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    indexed = normalise_archives(write_archives(pages, str(tmp_path / "warc")))
    found = {r.page_id: r for r in read_archives(indexed).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    for row in indexed.collect():
        for line in open(row["index"]):
            offset, size = map(int, line.split("\t")[:2])
            with open(row.path, "rb") as file:
                file.seek(offset)
                assert gzip.decompress(file.read(size)).startswith(b"WARC/1.1\r\n")


def test_main_text_without_labels_in_the_page():
    labelled = ["<body><nav><a>one</a><a>two</a></nav><article><h1>Title here</h1><p>" + "some words " * 40
                + "</p></article><footer>end note</footer></body>"] * 5
    weights = learn_weights(labelled)
    page = ("<html><head><title>T</title><script>var a = '</p>';</script></head><body><ul class='menu'><li><a>Home</a></li></ul>"
            "<div class='post'><h2>A&amp;B</h2><p>" + "long text&nbsp;here " * 20 + "</p><div class='ad'>buy now</div><p>End<br>line.</p></div>"
            "<div id='comments'><p>" + "first comment " * 5 + "</p></div></body></html>")
    assert main_text(page, weights) == "A&B\n\n" + " ".join(["long text here"] * 20) + "\n\nEnd line."
    assert main_text("", weights) == main_text("<nav>menu</nav>", weights) == ""


def test_best_region_equals_brute_force():
    chosen = random.Random(2)
    for _ in range(200):
        scores = [chosen.randint(-5, 5) for _ in range(12)]
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max(sum(scores[a:b]) for a in range(13) for b in range(a, 13))


@pytest.mark.parametrize("spread", [3, 64])
def test_nearest_codes_equal_brute_force(spark, spread):
    chosen = random.Random(spread)
    rows = [(i, sum(1 << b for b in chosen.choices(range(spread), k=30)) - (1 << 63)) for i in range(300)]
    rows = [(i, code if code < 1 << 63 else code - (1 << 64)) for i, code in rows]
    vectors = spark.createDataFrame(rows + [(None, 1), (999, None), rows[3]], "vec_id long, code long")
    found = {(r.query_id, r.rank): (r.vec_id, r.distance) for r in
             nearest_codes(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()}
    want = {}
    for i, code in rows[::20]:
        best = sorted((((code ^ other) & (1 << 64) - 1).bit_count(), j) for j, other in rows if j != i)[:5]
        want |= {(i, rank): (j, distance) for rank, (distance, j) in enumerate(best, 1)}
    assert found == want
