"""The text operators on small made-up rows, against plain Python versions."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from salesflow.llm import katz, similar_texts
from salesflow.llm.boilerplate import drop_site_lines, host_of
from salesflow.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, open_codec
from salesflow.llm.curriculum import mix_documents, plan_mix
from salesflow.llm.fingerprints import fingerprint, likeness
from salesflow.llm.licenses import TEMPLATES, scan_licenses
from salesflow.llm.quality import common_words, judge_quality
from salesflow.llm.text import small_batches
from salesflow.llm.tool_calls import canonical, link_tool_calls, schema_errors
from salesflow.llm.toxicity import fit_tagger, marginals, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size int, key string, row string, id int"
VOCABULARY = [f"w{i}" for i in range(60)]


def made_up(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, empty and null ones, and columns named like internal ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.choice([1, 4, 30, 80]))) for _ in range(n)]
    for i in range(0, n, 4):
        words = texts[i].split()
        if i % 8:
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ["", None, " \n\t", None]
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", "b", None]), i, "k", "r", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_hand(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    top = {i: i for i in sets}

    def find(i):
        return i if top[i] == i else find(top[i])
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                top[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("width, percent, block", [(3, 90, 2000), (2, 60, 3)])
def test_similar_groups_match_all_pairs(docs, monkeypatch, width, percent, block):
    monkeypatch.setattr(similar_texts, "BLOCK_DOCUMENTS", block)
    got = {r[0]: (r[1], r[2]) for r in similar_texts.similar_groups(docs, width=width, percent=percent).collect()}
    assert got == groups_by_hand([(r.doc_id, r.text) for r in docs.collect()], width, percent)


def test_fingerprints_estimate_similarity(spark):
    words = [f"x{i}" for i in range(400)]
    rows = [(" ".join(words), " ".join(words)), (" ".join(words), " ".join(words[:200] + VOCABULARY * 3)), ("a b", "c d"), (None, ""), ("", "a")]
    df = spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x"))
    got = [r.x for r in df.collect()]
    assert got[0] == 1 and got[3] == 1 and got[4] == 0 and got[2] < 0.1
    assert abs(got[1] - 196 / 639) < 0.15 + 0.1


def test_mix_meets_targets_and_keeps_columns(docs, empty):
    rows = plan_mix(docs).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r["row"]["source"] == source]
        taken = sum(p["taken"] for r in own for p in r["passes"])
        assert sum(r["size"] for r in own) == own[0]["source_size"] and abs(taken - own[0]["target"]) <= 1
    assert abs(sum({r["row"]["source"]: r["target"] for r in rows}.values()) - 1.5 * sum(r["size"] for r in rows)) < 1e-6
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and max(Counter(r.doc_id for r in mixed.collect()).values()) <= 2
    assert mix_documents(empty).count() == 0


def test_site_lines_go_where_the_site_repeats_them(spark, empty):
    rows = [(f"menu\ntext {i}", "s", i) for i in range(10)] + [("menu\nonce", "t", 10), (None, "s", 11), ("", None, 12)]
    df = spark.createDataFrame(rows, "text string, source string, line int")
    got = {r.line: r.text for r in drop_site_lines(df, max_ratio=0.5).collect()}
    assert got == {**{i: f"text {i}" for i in range(10)}, 10: "menu\nonce", 11: None, 12: ""}
    whole = drop_site_lines(df, max_ratio=0.5, max_loss=0.1)
    assert whole.where("text like 'menu%'").count() == 11
    assert drop_site_lines(empty).count() == 0
    hosts = spark.createDataFrame([("https://u:p@A.example.com:80/x",), ("none",), (None,)], "u string").select(host_of(F.col("u")))
    assert [r[0] for r in hosts.collect()] == ["a.example.com", None, None]


def test_small_sites_lose_their_frames_and_keep_chance_repeats(spark):
    sizes = {"two": 2, "four": 4, "twenty": 20, "forty": 40}
    rows = [(f"{'menu' if i < 3 else 'none'} {s}\n{'chance' if i < 2 else 'own'} {i // 2 if i < 2 else i}\ntext {i}", s, i) for s, n in sizes.items() for i in range(n)]
    got = {(r.source, r.i): r.text for r in drop_site_lines(spark.createDataFrame(rows, "text string, source string, i int")).collect()}
    assert got["two", 0] == "text 0" and got["four", 2] == "own 2\ntext 2" and got["twenty", 1] == "text 1"
    assert got["forty", 0] == "chance 0\ntext 0"


def test_site_lines_match_a_plain_ratio(spark):
    rng = random.Random(8)
    pages = [(i, rng.choice("aab"), "\n".join(rng.choices([f"line {k * k // 9}" for k in range(30)], k=4) + [f"own {i}"])) for i in range(80)]
    pages.append((80, *pages[0][1:]))
    sites = {s: {t for _, of, t in pages if of == s} for s in "ab"}

    def stays(site, line):
        found = sum(line in t.split("\n") for t in sites[site])
        return found < 2 or found / len(sites[site]) <= 0.1
    got = {r.i: r.text for r in drop_site_lines(spark.createDataFrame(pages, "i int, source string, text string"), max_ratio=0.1).collect()}
    assert got == {i: "\n".join(x for x in t.split("\n") if stays(s, x)) for i, s, t in pages}


def test_sources_lose_rare_banners_but_not_copied_documents(spark):
    import corpus_pipeline

    banner = "A banner that stands on few documents"
    rows = [(i, f"own text {i} " * 9 + (f"\n{banner}" if i < 8 else ""), "s") for i in range(300)]
    rows += [(300, f"{banner}\nshort", "s"), (301, banner, "s")]
    copied = "\n".join(f"line {k} of a document with edited copies" for k in range(9))
    rows += [(400 + i, f"{copied}\nedit {i}", "s") for i in range(7)]
    got = {r.doc_id: r.text for r in corpus_pipeline.without_site_lines(spark, spark.createDataFrame(rows, "doc_id int, text string, source string"), "").collect()}
    assert got == {i: t if i > 300 else t.replace(f"\n{banner}", "").replace(f"{banner}\n", "") for i, t, _ in rows}


def test_quality_counts_match_a_plain_version(docs, empty):
    extra = [(900, "a b c d e f g h " * 3, "en", "a", 1, "k", "r", 1), (901, "one #\n\none #\n two", "xx", "a", 1, "k", "r", 1)]
    rows = docs.union(docs.sparkSession.createDataFrame(extra, SCHEMA))
    got = {r.doc_id: r for r in judge_quality(rows).collect()}
    for r in rows.collect():
        w = (r.text or "").split()
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(8)}
        assert (got[r.doc_id].n_words, got[r.doc_id].word_chars, got[r.doc_id].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    assert (got[901].n_symbols, got[901].n_dup_lines, got[901].base_failed, got[901].kept) == (2, 1, True, False)
    assert judge_quality(empty).count() == 0


def test_any_language_has_common_words(spark):
    # A made-up language, a text in it without its common words, and one that repeats a word.
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["ka", "lo", "mi", *VOCABULARY], [9, 6, 3, *[0.3] * 60], k=100)), "xx") for i in range(80)]
    rows += [(80, " ".join(rng.choices(VOCABULARY, k=100)), "xx"), (81, "again " * 500, "xx"), (82, None, "xx"), (83, "a b", None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.language: r.words for r in common_words(df, n_common=3).collect()} == {"xx": ["ka", "lo", "mi"], "": ["a", "b"]}
    got = {r.doc_id: r for r in judge_quality(df, n_common=3, max_class_distance=1.0).collect()}
    assert all(got[i].kept for i in range(80)) and not got[80].kept and got[80].word_distance > 0.4 and got[83].word_distance is None


def test_bpe_agrees_with_tiktoken_and_comes_back(spark):
    codec = open_codec()
    ours = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(5)
    signs = ["the", " ", "\n", "é", "ß", "'s", "Zebra", "0", "\U0001F600", "\x00", "中", "<|endoftext|>", "\t"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(300)] + ["ab" * 3000, "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "token_ids int, text string")
    rows = decode_ids(encode_texts(df, codec), codec).collect()
    assert [r.token_ids for r in rows] == [ours.encode_ordinary(r.text or "") for r in rows]
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    e, enter, stay = rng.normal(size=6), -0.7, 1.3
    odds, _ = marginals(np.concatenate([e, e[:2]]), np.array([0, 6]), np.array([6, 2]), enter, stay)
    weight = {}
    for code in range(64):
        tags = [code >> k & 1 for k in range(6)]
        steps = [(stay if a else enter) for a, b in zip([0, *tags], tags) if b]
        weight[code] = np.exp(sum(x for x, t in zip(e, tags) if t) + sum(steps))
    for k in range(6):
        on = sum(w for c, w in weight.items() if c >> k & 1)
        assert np.isclose(1 / (1 + np.exp(-odds[k])), on / sum(weight.values()))


def test_toxicity_finds_held_out_documents_and_spans(spark):
    rng = random.Random(4)
    bad = ["awful1", "awful2", "awful3"]  # made-up words that stand for insults

    def text(toxic):
        words = rng.choices(VOCABULARY, k=30)
        return " ".join([*words[:15], rng.choice(bad), *words[15:]] if toxic else words)
    labels = [i % 4 == 0 for i in range(200)]
    tagger = fit_tagger([text(t) for t in labels], labels)
    rows = [(i, text(i % 2 == 0), "x") for i in range(40)] + [(41, None, "x"), (43, "", "x")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxicity string"), tagger).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id % 2 == 0) for r in got)
    assert all(r.text[s.start:s.end] in bad for r in got for s in r.toxic_spans)
    assert fit_tagger([], []).tag(["a b"])[0].max() < 0.01


@pytest.mark.parametrize("share", [1e-6, 0.016])
def test_katz_probabilities_sum_to_one_and_make_up_the_scores(docs, monkeypatch, share):
    monkeypatch.setattr(katz, "SLICE_TOKENS", 500)
    model = katz.fit_katz(docs, share=share)
    own = {r.word: 10 ** r.log_p for r in model.table.collect()}
    assert np.isclose(sum(own.values()) + 10 ** model.log_unseen, 1)
    assert (len(model.words.keys) < len(own)) == (share > 0.01) and model.slices > 1
    # Every pair has its own count, whether its words are frequent or not.
    texts = {r.doc_id: katz.token_hashes(r.text).tolist() for r in docs.collect()}
    count = Counter(pair for t in texts.values() for pair in zip([t[-1], *t], t))
    by = [*katz.discounts(Counter(count.values())), 1.0]
    assert np.allclose(by, model.discounts)
    after = {}
    for h in own:
        seen = {w: n * by[min(n, 6) - 1] for w in own if (n := count[h, w])}
        left, every = 1 - sum(own[w] for w in seen), sum(own[w] for w in seen) > 1 - 1e-12
        of = sum(seen.values()) if every else sum(count[h, w] for w in seen) + 1
        backoff = 1 if every else (1 - sum(seen.values()) / of) / left
        after |= {(h, w): seen[w] / of if w in seen else backoff * own[w] for w in own}
        assert np.isclose(sum(after[h, w] for w in own) + backoff * 10 ** model.log_unseen, 1)

    scores = {r.doc_id: r for r in katz.score_texts(docs, model).collect()}
    for doc_id, t in texts.items():
        expected = sum(np.log10(after[pair]) for pair in zip([t[-1], *t], t))
        assert np.isclose(scores[doc_id].score, expected) and scores[doc_id].n_known == len(t)


def test_tokens_of_many_texts_are_those_of_each():
    texts = ["A b  a", None, "", " \t\n", "\x1cÉ x\x0bB\x0c", "b\u00a0c ÉA é\x00"]
    tokens = katz.Tokens.of(pa.array(texts))
    words = [[xxhash.xxh3_64_intdigest(w) | 1 << 63 for w in (t or "").encode().lower().split()] for t in texts]
    assert [tokens.distinct[tokens.at[tokens.owner == i]].tolist() for i in range(6)] == [[w - (1 << 64) for w in own] + [katz.END] for own in words]


def test_katz_model_of_nothing_knows_nothing(docs, empty):
    model = katz.fit_katz(empty)
    assert katz.score_texts(docs.limit(1), model).first().n_known == 0 and katz.score_texts(empty, model).count() == 0


def test_a_kept_text_is_sent_once_to_be_encoded(docs):
    codec = open_codec()
    encoded = encode_texts(docs, codec)
    assert "_text" not in encoded._jdf.queryExecution().analyzed().toString()
    got = {r.doc_id: (r.text, r.token_ids) for r in encoded.collect()}
    assert got == {r.doc_id: (r.text, codec.encode(r.text or "")) for r in docs.collect()}


def test_short_pieces_are_merged_side_by_side_as_by_themselves():
    codec, rng = open_codec(), random.Random(6)
    for n in (2, 3, 9, 32):
        pieces = ["".join(rng.choices("aetin sr", k=n)).encode() for _ in range(200)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in codec.merge_short(pieces)] == [codec.merge(p) for p in pieces]


def test_batches_hold_few_long_texts():
    texts = ["x" * 60, None, "y" * 60, "", "z" * 500, "é" * 10, "w"]
    batch = pa.record_batch([pa.array(range(7)), pa.array(texts)], names=["id", "text"])
    parts = [b.column(1).to_pylist() for b in small_batches(iter([batch, batch.slice(0, 0)]), 1, 100)]
    assert sum(parts, []) == texts and len(parts) > 2 and all(sum(len((t or "").encode()) for t in p[1:]) <= 100 for p in parts)


def test_licences_are_found_where_they_stand(spark):
    header = TEMPLATES["GPL-3.0 header"]
    changed = header.replace("either version 3", "at your choice version 3")
    rows = [(i, f"some words\n{t} and more", "x") for i, t in enumerate(TEMPLATES.values())] + [
        (90, changed, "x"), (91, None, "x"), (92, "the license of version", "x")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, licenses string")).collect()}
    for i, (name, t) in enumerate(TEMPLATES.items()):
        match = next(m for m in got[i].licenses if m.license == name)
        assert match.coverage == 1 and got[i].text[match.start:match.end] == t
    assert 0.8 < got[90].licenses[0].coverage < 1 and got[91].licenses == [] and got[92].licenses == []


def test_tool_calls_are_linked_in_order(spark):
    # Made-up calls: a chain, a circle, a repeated row, a missing result and bad arguments.
    calls = [(1, "c", 3, "t", '{"b":1,"a":"é"}', "b"), (1, "b", 5, "t", '{"a":"x"}', "a"), (1, "a", 9, "t", "{}", "zz"),
             (1, "a", 9, "t", "{}", "zz"), (2, "p", 1, "u", None, "q"), (2, "q", 2, "t", "not json", "p"), (2, None, 3, "t", "{}", None)]
    results = [(1, "c", 4, "done"), (1, "b", 6, None), (3, "a", 1, "other")]
    df = link_tool_calls(spark.createDataFrame(calls, "conv_id int, call_id string, turn int, name string, arguments string, parent_id string"),
                         spark.createDataFrame(results, "conv_id int, call_id string, turn int, content string"),
                         {"t": {"type": "object", "required": ["a"]}})
    got = df.collect()
    assert [(r.call_id, r.depth, r.answered) for r in got] == [("a", 0, False), ("b", 1, True), ("c", 2, True), ("p", None, False), ("q", None, False)]
    assert got[0].errors == ["$.a: missing"] and got[3].errors == ["unknown tool u"] and got[4].errors == ["$: not JSON"]
    assert got[2].message == '{"arguments":{"a":"é","b":1},"id":"c","name":"t","parent":"b","result":"done"}'
    assert canonical({"b": [1.5, None], "a": True}) == '{"a":true,"b":[1.5,null]}'
    assert schema_errors({"n": 0}, {"properties": {"n": {"type": "integer", "minimum": 1}}}) == ["$.n: out of range"]


def test_odd_arguments_are_reported_and_fail_nothing(spark):
    # Made-up arguments: a huge number, half a character, deep nesting.
    odd = {"a": '{"n":' + "9" * 400 + "}", "b": '{"n":"\\ud800"}', "c": "[" * 100_000, "d": '{"n":null}', "e": '{"n":"x"}'}
    calls = spark.createDataFrame([(1, k, 1, "t", v, None) for k, v in odd.items()],
                                  "conv_id int, call_id string, turn int, name string, arguments string, parent_id string")
    results = spark.createDataFrame([], "conv_id int, call_id string, turn int, content string")
    schema = {"properties": {"n": {"type": ["integer", "null"]}}}
    got = {r.call_id: r.errors for r in link_tool_calls(calls, results, {"t": schema}).collect()}
    assert got == {"a": [], "b": ["$: not Unicode"], "c": ["$: nested too deeply"], "d": [], "e": ["$.n: not of type integer or null"]}
    assert link_tool_calls(calls.limit(0), results, {}).count() == 0


def test_pipeline_keeps_columns_between_stages(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = similar_texts.read_documents(spark, folder)
    columns = docs.columns
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*columns, "token_ids"] and 0 < result.count()
