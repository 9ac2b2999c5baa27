"""Toxicity, tokens, page text and chat roles."""

from __future__ import annotations

import random

import pyarrow as pa
from llm_texts import as_documents, made_texts
from pyspark.sql import functions as F

from tripstar.llm import byte_pairs, chat_format, page_text, toxicity


def test_tokens_decode_to_the_same_bytes(spark):
    rows = made_texts(4) + [(500, "it's 12  spaces   here\n\n ok 😀é" * 9000)]
    docs = as_documents(spark, rows).withColumn("token_ids", F.lit("clash"))
    path = byte_pairs.rank_file()
    encoder = byte_pairs.encoding(byte_pairs.read_ranks(path))
    found = byte_pairs.decode(byte_pairs.encode(docs, path), path).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    for row in found:
        assert row.token_ids == encoder.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded) == (texts[row.doc_id] or "").encode()


def test_long_white_space_is_encoded_as_the_split_pattern_would(spark):
    path = byte_pairs.rank_file()
    ranks = byte_pairs.read_ranks(path)
    gaps = [" " * 20_000, " \n\t\u3000\xa0" * 5_000, "\n" * 10_001 + "\x1c"]
    for text in [f"{a}{gap}{b}" for gap in gaps for a in ("", "one", "two\x1d") for b in ("", "b", "7 x", "'s", "\x1f.")]:
        assert byte_pairs.encode_text(text, ranks).tolist() == byte_pairs.encoding(ranks).encode_ordinary(text)
    longest = " " * 2_000_000 + "end"
    row = byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([(longest,)], "text string"), path), path).first()
    assert bytes(row.decoded).decode() == longest


def test_toxicity_on_held_out_documents_and_altered_insults(spark):
    # Invented words stand for insults.
    rng = random.Random(5)
    texts = [(i, t) for i, t in made_texts(5, 400) if i < 400]
    toxic = {i: int(rng.random() < 0.3) for i, _ in texts}
    docs = []
    for i, text in texts:
        words = text.split()
        for _ in range(3 * toxic[i]):
            words[rng.randrange(len(words))] = rng.choice(["blogwump", "zegfrotz"])
        docs.append((i, " ".join(words)))
    labels = spark.createDataFrame([*toxic.items(), (1, None)], "doc_id long, toxic int")
    scored = toxicity.score(as_documents(spark, docs + [(999, None)]), labels).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 400]
    right = sum(r.predicted == toxic[r.doc_id] for r in held)
    assert len(held) > 80 and right >= 0.95 * len(held)
    assert next(r for r in scored if r.doc_id == 999).predicted == 0
    model = toxicity.train([t for _, t in docs], [toxic[i] for i, _ in docs])
    plain = texts[0][1]
    altered = [plain, f"{plain} blo-gwump zegxfrotz", f"{plain} b l o g w u m p you z e g f r o t z"]
    scores = toxicity.score_texts(pa.array(altered), model)
    assert scores[0] < 0.5 < min(scores[1:])


def test_page_text_by_marks_and_by_the_style_tree(spark):
    marked = "<nav><p>Menu</nav><article><h1>Title &amp; more</h1><p>a  b\n c <b>d</b><div class='share-bar'>x</div><p>e</article><footer>f"
    frame = "<div class=a>All pages say this</div><div class=b><p>%s<p>own</div>"
    pages = [(1, "http://x.y/1", marked), (2, None, None), (3, "http://x.y/2", "plain <b>text")]
    pages += [(10 + k, f"http://site.z/{k}", frame % f"words {k} of this page alone") for k in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "Title & more\na b c d\ne"
    assert (found[2], found[3]) == ("", "plain text")
    assert [found[10 + k] for k in range(5)] == [f"words {k} of this page alone\nown" for k in range(5)]


def test_page_text_drops_what_articles_of_a_site_share(spark):
    article = "<article><h1>Title %s</h1><p class=zq>Read our terms</p><p>Words of article %s</p><div class=kx><p>Buy now</div><p>Same end</article>"
    pages = [(k, f"http://site.z/{k}", article % (k, k)) for k in range(5)]
    pages += [(10 + k, f"http://copies.z/?from={k}", article % ("one", "one")) for k in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(5)] == [f"Title {k}\nWords of article {k}\nSame end" for k in range(5)]
    # Copies of one page do not tell its frame from its text.
    assert {found[10 + k] for k in range(5)} == {"Title one\nRead our terms\nWords of article one\nBuy now\nSame end"}


def test_roles_are_recovered_from_markers_and_order(spark):
    # Made-up chat turns; every third has lost its role.
    rows = []
    for conv in range(40):
        for turn in range(6):
            role = ("user", "assistant")[turn % 2]
            text = "short ask?" if turn % 2 == 0 else "a long answer " * 20
            rows.append((conv, turn, None if (conv + turn) % 3 == 0 else role, text))
    rows += [(50, 0, None, "Human: hi <|system|>"), (50, 1, None, "### Assistant: hello"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for piece in (10_000, 2):
        found = {(r.conv_id, r.turn): r for r in chat_format.recover_roles(turns, piece).collect()}
        assert len(found) == len(rows)
        assert all(found[c, t].role == ("user", "assistant")[t % 2] for c in range(40) for t in range(6))
        assert found[50, 0].rendered == "<|user|>\nhi < |system|>\n<|end|>\n"
        assert found[50, 1].text == "hello"


def test_repeated_and_unnumbered_turns_of_a_conversation_cut_by_the_sort(spark):
    # Made-up turns: one conversation of 300 turns, each sent twice, beside short ones.
    rows = [(7, turn, ("user", "assistant")[turn % 2] if turn % 5 else None, f"turn {turn}") for turn in range(300)] * 2
    rows += [(conv, 0, "user", "hello") for conv in range(10, 40)] + [(8, None, "user", "b"), (8, 3, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("clash"))
    for piece in (10_000, 40):
        found = chat_format.recover_roles(turns, piece).collect()
        assert len(found) == len(rows)
        assert {(r.turn, r.place, r.role) for r in found if r.conv_id == 7} == {(k, k + 1, ("user", "assistant")[k % 2]) for k in range(300)}
        assert [r.place for r in sorted((r for r in found if r.conv_id == 8), key=lambda r: r.text)] == [1, 2]
    assert chat_format.recover_roles(turns.limit(0)).count() == 0
