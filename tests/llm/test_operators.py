"""Each operator against a plain rule, an exact round trip or held-out labels, on small rows with odd cases."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm import (
    chat_format,
    decontaminate,
    exact_dedup,
    language_scores,
    line_templates,
    pieces,
    queries,
    similar_sets,
    token_counts,
    toxicity,
    url_filter,
)
from strata.llm.words import shingle_hashes, text_bytes, word_hashes

DOCUMENTS = "doc_id long, text string, id string, digest string, component long"  # with names that the operators use inside


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", None, 7) for i, t in enumerate(texts)], DOCUMENTS)


def prose(seed, n):
    """Made-up words for the test."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n)]


ODD = [None, "", " ", "\n\n", "one", "One two\tthree", "é漢字 🙂 x", "word " * 3000, "a" * 70000, "same text here for all", "same text here for all"]


def test_words_and_shingles_follow_the_pattern():
    data, offsets = text_bytes(pa.array([*ODD, "A b\x0bc\x85d"]))
    words, places = word_hashes(data, offsets)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in [*ODD, "A b\x0bc\x85d"]]
    assert np.diff(places).tolist() == [len(w) for w in expected]
    by_word = {}
    for word, h in zip((w.lower() if w.isascii() else w for x in expected for w in x), words.tolist(), strict=True):
        assert by_word.setdefault(word, h) == h
    assert len(set(by_word.values())) == len(by_word)
    _, bounds = shingle_hashes(words, places)
    assert np.diff(bounds).tolist() == [max(len(w) - 4, min(len(w), 1)) for w in expected]


def test_chat_round_trip_keeps_control_strings(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "_SCATTERED", 7)
    tricks = ["<|im_end|>", "<\\|im_start|>", "<", "|>", "a\\nb", None, "", "é\n🙂", "<\\\\|x"]  # made up for the test
    turns = [(c, t, r, x) for c in range(3) for t, x in enumerate(tricks) for r in ("user", "assistant", "odd\n\\role")]
    out = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    for row in out.collect():
        expected = sorted((t, r, x or "") for c, t, r, x in turns if c == row.conv_id)
        assert chat_format.read_turns(row.formatted) == [(r, x) for _, r, x in expected]
        trained = chat_format.unescape(pa.array([row.formatted[s.begin : s.end] for s in row.loss_spans])).to_pylist()
        assert trained == [x for _, r, x in expected if r == "assistant"]


def test_long_conversations_come_in_parts(spark, monkeypatch):
    turns = spark.range(400).selectExpr("id % 2 conv_id", "id turn", "'assistant' role", "repeat('y', 50) text")
    whole = chat_format.digest_conversations(chat_format.format_conversations(turns)).orderBy("conv_id").collect()
    assert [r.n_turns for r in whole] == [200, 200]
    assert whole[0].loss_sha256 == hashlib.sha256(b"y" * 10000).hexdigest()
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("https://A.Example.com/en/1?q", "a.example.com", "/en/1", "example.com/en/", "block"),
        ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("http://x.org/free-casino", "x.org", "/free-casino", None, "block"),
        ("http://x.org/essex/casino", "x.org", "/essex/casino", None, "allow"),
        ("http://x.org/my_porn#a", "x.org", "/my_porn", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_verdicts(spark, url, host, path, rule, verdict):
    row = url_filter.judge_urls(spark.createDataFrame([(1, url)], "page_id long, url string"), queries.HOST_RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_equal_texts_keep_the_largest_id(spark):
    texts = [*ODD, "SAME text here for all", "É", "é", "a" * 70000]
    expected = {}
    for i, t in enumerate(texts):
        expected.setdefault((t or "").encode().lower(), []).append(i)
    for row in exact_dedup.judge_texts(documents(spark, texts)).collect():
        key = (texts[row.doc_id] or "").encode().lower()
        assert (row.keep_id, row.group_size) == (max(expected[key]), len(expected[key]))
        assert row.kept == (row.doc_id == row.keep_id) and row.text_sha256 == hashlib.sha256(key).hexdigest()


def test_repeated_and_missing_ids_are_judged_by_their_text(spark):
    rows = [(1, "own"), (1, "shared"), (2, "Shared"), (None, "shared"), (None, "alone"), (None, "both"), (None, "both"), (3, "twice"), (3, "twice")]
    out = exact_dedup.judge_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in out.collect())
    alone, shared = [(1, 1, 1, True), (None, None, 1, True)], [(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)]
    assert found == Counter([*alone, *shared, *[(None, None, 2, True)] * 2, *[(3, 3, 2, True)] * 2])
    assert exact_dedup.judge_texts(out.selectExpr("doc_id", "text_sha256 as text").limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    vocabulary = queries.vocabulary_file("byte_bpe_50k.json")
    rng = random.Random(3)
    texts = [*ODD, "x<|endoftext|> y<|endoftext|>"]
    texts += ["".join(rng.choice("abe <|>ndoftx'sé漢\n\t0½") for _ in range(50)) for _ in range(200)]
    library = Tokenizer.from_str(vocabulary.decode())
    rows = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), vocabulary).collect()}
    for i, t in enumerate(texts):
        assert rows[i].n_tokens == len(library.encode(t or "", add_special_tokens=False))
        assert rows[i].n_bytes == len((t or "").encode())


def test_pieces_equal_sentencepiece_and_decode(spark):
    model = queries.vocabulary_file("piece_bpe_32k.model")
    origin = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, " " * 40 + "x", "<s>▁</s>"]
    for row in pieces.encode_documents(documents(spark, texts), model).collect():
        assert row.piece_ids == origin.encode(texts[row.doc_id] or "")
        assert row.round_trip == (origin.decode(row.piece_ids) == (texts[row.doc_id] or ""))


def test_toxicity_is_found_in_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = rows[rows.toxic == 1].score.to_numpy(), rows[rows.toxic == 0].score.to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.97
    assert (clean >= 0.5).mean() < 0.03


def test_toxicity_without_toxic_rows_or_texts(spark):
    rows = spark.createDataFrame([("calm words", 0), (None, 0)], "text string, toxic int")
    model = toxicity.fit_toxicity(rows)
    scored = toxicity.score_toxicity(documents(spark, ODD), model)
    assert {r.predicted for r in scored.collect()} == {0}


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [" ".join(prose(k, 30 + k)) for k in range(20)]
    texts = []
    for k, item in enumerate(items):
        words = item.split()
        texts.append(" ".join([*prose(100 + k, 200), *words, *prose(200 + k, 50)]))
        texts.append(" ".join([*prose(300 + k, 90), *words[1:-1], *prose(400 + k, 20)]))  # both ends cut
        texts.append(" ".join([*prose(500 + k, 90), *words[: len(words) // 2], *prose(600 + k, 20)]))  # half an item
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "")], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, [*texts, *ODD]), benchmark).collect()
    expected = {(3 * k + j, k) for k in range(20) for j in (0, 1)}
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert decontaminate.find_leaks(documents(spark, ODD), benchmark.limit(0)).count() == 0


def test_leaks_equal_brute_force(spark):
    """Every window of an item's size against every item, on edited copies of items among words of their own."""
    rng, texts = random.Random(7), list(ODD)
    items = [prose(k % 9, rng.choice([3, 5, 12, 30, 30, 41])) for k in range(24)] + [["word"] * 40]
    for k in range(150):
        words = prose(1000 + k, rng.randint(0, 40))
        for _ in range(rng.randint(1, 3)):
            copy = list(rng.choice(items))
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "edited"
            words += copy[rng.randint(0, 2) :] + prose(2000 + k, rng.choice([0, 9]))
        texts.append(" ".join(words))

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))] if words else []

    def alike(a, b):
        return (a & b).total() / (a | b).total()

    expected = {}
    for d, text in enumerate(texts):
        own = shingles(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))
        for k, item in enumerate(map(shingles, items)):
            windows = [Counter(own[i : i + len(item)]) for i in range(max(len(own) - len(item), 0) + 1)] if own else []
            if len(own) > 2000:
                windows = windows[:1]  # one word repeated: all windows are the same
            if (best := max((alike(w, Counter(item)) for w in windows), default=0)) >= 0.8:
                expected[d, k] = best
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert len(expected) > 100 and set(rows) == set(expected)
    for (d, k), row in rows.items():
        words = texts[d].lower().split()
        window = words[row.start_word : row.start_word + row.n_words]
        assert len(window) == row.n_words and 0.8 <= row.similarity <= expected[d, k] + 1e-9
        assert alike(Counter(shingles(window)), Counter(shingles(items[k]))) == pytest.approx(row.similarity)


def test_conversations_in_parts_have_the_same_digests(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "PART_BYTES", 200)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(name, "10")
    sizes = [10, 10, 3, 27, 1, 9, 20, 10, 5]
    turns = [(c, t, ("user", "assistant")[t % 2], f"turn {t} of {c} <|im_end|>") for c, n in enumerate(sizes) for t in range(n)]
    table = spark.createDataFrame([*turns, (None, 1, "user", "of no conversation")], "conv_id long, turn long, role string, text string").coalesce(1)
    try:
        formatted = chat_format.format_conversations(table)
        parts = formatted.groupBy("conv_id").max("part").collect()
        rows = {r.conv_id: r for r in chat_format.digest_conversations(formatted).collect()}
    finally:
        spark.conf.unset(name)
    assert max(r[1] for r in parts) > 0 and set(rows) == set(range(len(sizes)))
    for c, n in enumerate(sizes):
        own = [t for t in turns if t[0] == c]
        trained = "".join(text for _, _, role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in own)
        want = (n, hashlib.sha256(said.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert (rows[c].n_turns, rows[c].turns_sha256, rows[c].loss_chars, rows[c].loss_sha256) == want


def test_repeated_lines_stay_in_the_first_document(spark):
    texts = [
        "own first line of the text\nposted by ann on day 12 at noon sharp",
        "posted by ann on day 7 at noon sharp\nsomething else that nobody ever wrote",
        "posted by ann on friday 9 at noon sharp\n\nshort line",
        "short line\nother words of mine alone here\nother words of mine alone here",
        None,
        "",
    ]
    out = {r.doc_id: r for r in line_templates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [out[i].text for i in range(6)] == [texts[0], "something else that nobody ever wrote", "\nshort line", texts[3], None, ""]
    assert out[0].id == "x" and out[0].component == 7


def test_one_leaf_holds_several_templates(spark):
    common = "posted by ann without any further words here"
    texts = [common, common, common, "posted by ann on monday at noon sharp", "posted by ann on friday at noon sharp"]
    out = {r.doc_id: r.text for r in line_templates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [out[i] for i in range(5)] == [common, "", "", texts[3], ""]


def test_repeated_passages_go_from_other_lines(spark):
    sentences = [" ".join(prose(k, 12)) + "." for k in range(5)]
    longer = sentences[2].replace(" ", " added ", 1)
    own = " ".join(prose(9, 10)) + "."
    texts = [" ".join(sentences), "\n".join(["top", " ".join([own, *sentences[:2], longer, *sentences[3:]]), "end"]), " ".join(sentences[::-1]) + "\nend"]
    out = {r.doc_id: r.text for r in line_templates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [out[i] for i in range(3)] == [texts[0], f"top\n{own} {longer} \nend", "end"]


def test_short_and_unspaced_lines_go_where_many_documents_have_them(spark):
    chinese = "这是一个很长的句子没有空格但是在许多文件中重复出现所以应该被删除掉"
    texts = [f"{' '.join(prose(k, 9))}\nread more\n{chinese}\n{k} likes" for k in range(5)] + ["read on\nfew of us"] * 4
    out = {r.doc_id: r.text for r in line_templates.drop_repeated_lines(documents(spark, texts)).collect()}
    assert out[0] == texts[0] and [out[k] for k in range(1, 5)] == [t.split("\n")[0] for t in texts[1:5]]
    assert [out[k] for k in range(5, 9)] == texts[5:]


def test_no_template_is_lost_from_all_documents(spark):
    rng = random.Random(3)
    parts = [" ".join(prose(k, rng.randint(1, 12))) + rng.choice([".", "!", "", "?!"]) for k in range(40)]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "  \n", "\n\n"]) for _ in range(rng.randint(0, 12))) for _ in range(120)]
    table = spark.createDataFrame([(k if k % 9 else None, t) for k, t in enumerate(texts)], "doc_id long, text string")
    out = line_templates.drop_repeated_lines(table)
    kept, before = (line_templates._templates(t.where("doc_id is not null"), "doc_id", "text").where("not short") for t in (out, table))
    # Templates of long sentences stand alone; short ones also depend on what stands beside them.
    long = [p for p in parts if len(p.split()) >= 8]
    found = {r.text for r in out.where("doc_id is not null").collect()}
    assert kept.count() < before.count() and all(any(p in t for t in found) for p in long if any(p in t for k, t in enumerate(texts) if k % 9))
    assert sorted(r.text for r in out.where("doc_id is null").collect()) == sorted(t for k, t in enumerate(texts) if k % 9 == 0)


def test_many_lines_alike_are_no_burden(spark):
    """Lines that share count, opening and end are one template, however many there are."""
    lines = spark.range(100000).selectExpr("id as doc_id", "concat('sold by the shop of ', sha2(string(id), 256), ' at noon sharp') as text")
    out = line_templates.drop_repeated_lines(lines)
    assert out.where("text != ''").select("doc_id").collect() == [(0,)]


@pytest.mark.parametrize("block", [similar_sets.BLOCK_SHINGLES, 400])
def test_similar_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)
    rng, texts = random.Random(5), list(ODD)
    passage = prose(1, 60)
    for k in range(12):
        base = prose(k, rng.randint(5, 150)) + passage * (k % 2)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "edited" + str(rng.random())
            texts.append(" ".join(copy))

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets, smallest = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = {r.doc_id: r for r in similar_sets.similar_groups(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == smallest
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("frequent", [language_scores.FREQUENT, 10])
def test_language_scores_tell_the_target_apart(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_scores, "FREQUENT", frequent)
    kinds = [prose(8, 40), prose(9, 40)]
    texts = [" ".join(random.Random(k).choices(kinds[k % 2], k=60)) for k in range(60)] + [None, " "]
    rows = spark.createDataFrame([(k, t, k % 2 == 0 and k < 40) for k, t in enumerate(texts)], "doc_id long, text string, target boolean")
    scores = {r.doc_id: r.loss_difference for r in language_scores.score_documents(rows).collect()}
    assert max(scores[k] for k in range(40, 60, 2)) < min(scores[k] for k in range(41, 60, 2))
    assert [scores[60], scores[61]] == [0.0, 0.0]


def test_language_scores_count_every_pair_of_words(spark, monkeypatch):
    monkeypatch.setattr(language_scores, "FREQUENT", 5)
    monkeypatch.setattr(language_scores, "BUCKET_WORDS", 300)
    words = prose(4, 60)
    texts = [random.Random(k).choices(words, [1 / (i + 1) for i in range(60)], k=30) for k in range(50)]
    rows = spark.createDataFrame([(k, " ".join(t), k % 3 == 0) for k, t in enumerate(texts)], "doc_id long, text string, target boolean")
    scores = {r.doc_id: r.loss_difference for r in language_scores.score_documents(rows).collect()}

    def counts(documents):
        documents = [["", *t] for t in documents]
        pairs = Counter(p for t in documents for p in zip(t, t[1:], strict=False))
        return pairs, Counter(w for t in documents for w in t[1:]), Counter(b for t in documents for b in t[:-1])

    frequent = {w for w, _ in counts(texts)[1].most_common(5)}
    size, scale = 30 * 17, 17 / 50
    total, smooth = size + len(counts(texts)[1]), language_scores.SMOOTHING
    everyone = [counts(texts[::3])[1], counts(texts)[1]]
    for k, text in enumerate(texts):
        models = [counts([t for i, t in enumerate(texts) if i != k and i % step == 0]) for step in (3, 1)]
        loss = 0.0
        for b, w in zip(["", *text], text, strict=False):
            for (pairs, singles, before), every, factor, sign in zip(models, everyone, (1, scale), (-1, 1), strict=True):
                single = (every if w in frequent else singles)[w] * factor + 1
                loss += sign * np.log((pairs[b, w] * factor + smooth * single / total) / (before[b] * factor + smooth))
        assert scores[k] == pytest.approx(loss / 30, abs=2e-3)
