"""Corpus operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from revlake.llm import decontamination, language_model, line_dedup, near_duplicates, nearest, packing, quality, sharding, token_files, toxicity
from revlake.operators.graph import connected_components
from revlake.llm.tokens import PieceEncoder

WORDS = "river stone cloud meadow lantern window bridge garden thunder copper velvet harbor willow ember frost".split()
# Names that operators use inside, as extra columns of the input.
CLASHING = ["print", "component_id", "word", "score", "size", "shard", "slot", "place", "row", "label", "_cuts", "n_tokens", "block"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


LINES = [prose(900 + k, 20) for k in range(4)]
TEXTS = [
    None, "", " \n\t ", "one", "one", "Two words", prose(1, 50), prose(1, 50), prose(1, 50) + " end",
    "\n".join([LINES[0], prose(2, 30), LINES[1]]), "\n".join([LINES[0] + " extra", prose(3, 30), LINES[1]]),
    "\n".join([LINES[2], LINES[2], LINES[3]]), prose(4, 9000), "İstanbul, <|endoftext|> naïve 日本語! x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return frame.withColumns({c: F.lit("x") for c in CLASHING})


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(500, k) for k in range(501, 600)] + [(700, 700)]
    found = connected_components(spark.createDataFrame(chain + star, "node long, low long")).collect()
    assert {(r.node, r.component) for r in found} == {(k, 100) for k in range(101, 141)} | {(k, 500) for k in range(501, 600)}


def test_near_duplicate_groups_match_all_pairs(docs):
    prints = {}
    for k, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i: i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {k: (f"{p:016x}", group[k]) for k, p in prints.items()}


def test_close_pairs_over_tiles_lose_none(spark):
    r = np.random.default_rng(5)
    base = r.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << r.choice(64, k, replace=False).astype(np.uint64)) for k in (1, 2, 3, 4) for _ in base]
    every = np.concatenate([base, np.tile(base, 4) ^ np.array(flips, np.uint64)])
    pairs = {(int(a), int(b)) for x in near_duplicates.close_pairs(every, every, 3) for a, b in zip(*x)}
    assert pairs == {(a, b) for a in range(len(every)) for b in range(len(every)) if int(every[a] ^ every[b]).bit_count() <= 3}


def test_repeated_lines_match_all_pairs(docs):
    seen, gone = [], set()
    for k, text in enumerate(TEXTS):
        for place, line in enumerate((text or "").split("\n")):
            words = set(re.split(r"[ \t\n\x0b\f\r]+", line.lower())) - {""}
            if words:
                if any(len(words & s) >= 0.8 * len(words | s) for s in seen):
                    gone.add((k, place))
                seen.append(words)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs).collect()} == gone and (4, 0) in gone
    kept = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    for k, text in enumerate(TEXTS):
        lines = None if text is None else "\n".join(x for p, x in enumerate(text.split("\n")) if (k, p) not in gone)
        assert kept[k] == (lines, sum(d == k for d, _ in gone))


def test_few_lines_are_compared_word_by_word(spark, monkeypatch):
    r = random.Random(8)
    vocabulary = [f"word{k}" for k in range(1500)]
    # Long lines that share many words without being alike, and variants of one line.
    unlike = [r.sample(vocabulary, 130) for _ in range(60)]
    base = [f"base{k}" for k in range(40)]
    variants = [[f"new{r.randrange(10**6)}" if k in gone else w for k, w in enumerate(base)] for gone in (set(r.sample(range(40), 2)) for _ in range(60))]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(unlike + variants)], "doc_id long, text string")
    compared, similar = [], line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda d, pairs, s: compared.append(pairs.count()) or similar(d, pairs, s))
    sets = [set(t) for t in unlike + variants]
    gone = {k for k, a in enumerate(sets) if any(len(a & b) >= 0.8 * len(a | b) for b in sets[:k])}
    assert {x.doc_id for x in line_dedup.repeated_lines(docs).collect()} == gone
    assert sum(compared) <= 4 * len(variants)


def test_variants_of_one_line_do_not_all_meet(spark, monkeypatch):
    r = random.Random(12)
    base = [f"base{k}" for k in range(70)]
    # Made-up variants: each has 4 to 9 words replaced by new ones.
    variants = [[f"new{r.randrange(10**6)}" if k in gone else w for k, w in enumerate(base)] for gone in (set(r.sample(range(70), r.randint(4, 9))) for _ in range(300))]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(variants)], "doc_id long, text string")
    made, stored = {}, line_dedup.stored
    sets = [set(t) for t in variants]
    gone = {k for k, a in enumerate(sets) if any(len(a & b) >= 0.8 * len(a | b) for b in sets[:k])}
    monkeypatch.setattr(line_dedup, "stored", lambda df, label: made.setdefault(f"{label}{len(made)}", stored(df, label)))
    assert {x.doc_id for x in line_dedup.repeated_lines(docs).collect()} == gone
    pairs = next(df for label, df in made.items() if label.startswith("candidates"))
    assert pairs.count() <= 4 * len(variants)


def test_short_lines_repeat_too(spark):
    lines = ["a b c d", "x", "A  b c d e", "b c d", "a b c", "x", "x y", "e d c b a f", "g h i j k", "g h i j"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert {r.place for r in line_dedup.repeated_lines(docs).collect()} == {2, 5, 7, 9}


def test_benchmark_leaks_with_edits_but_not_ordinary_text(spark, docs):
    items = [(k, prose(100 + k, 25)) for k in range(20)] + [(20, prose(100, 25)), (21, "one"), (22, None)]
    leaked = []
    for k in range(20):
        words = items[k][1].split()
        words[12] = "changed"
        leaked.append((1000 + k, f"{prose(k, 40)} {' '.join(words).upper()}! {prose(k + 50, 40)}"))
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaked, "doc_id long, text string"))
    found = decontamination.benchmark_leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id): r.edits for r in found}
    # The item of one word stands in two documents as it is.
    assert pairs.pop((3, 21)) == pairs.pop((4, 21)) == 0
    assert set(pairs) <= {(1000 + k, k) for k in range(20)} | {(1000, 20)}
    assert len(pairs) >= 19 and set(pairs.values()) == {1}


def test_leaks_with_a_fifth_of_new_words_are_found():
    r = random.Random(4)
    items = [(k, prose(2000 + k, 25)) for k in range(300)]
    texts = []
    for k, text in items:
        words = text.split()
        for place in r.sample(range(25), 5):
            words[place] = f"novel{k}x{place}"
        texts.append(f"before it {' '.join(words)} and after")
    found = {(doc, item) for doc, item, *_ in decontamination.ItemIndex(items, 0.2, 5).search(texts)}
    assert len(found & {(k, k) for k in range(300)}) >= 0.97 * 300


def test_a_leak_belongs_to_its_own_document():
    items = [(k, prose(3000 + k, 5)) for k in range(400)]
    texts = [t for _, item in items for t in ("clean words only", item)]
    found = {(doc, item) for doc, item, *_ in decontamination.ItemIndex(items, 0.2, 5).search(texts)}
    assert found == {(2 * k + 1, k) for k in range(400)}


def test_token_files_round_trip(spark, docs, tokenizer, tmp_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    token_files.write_token_files(docs, f"{tmp_dir}/ids", tokenizer)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_dir}/ids").collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksums(token_files.read_token_files(spark, f"{tmp_dir}/ids")).collect()}
    start = 0
    for k, text in enumerate(TEXTS):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[k].start, found[k].n_tokens, found[k].ids) == (start, len(ids), ids)
        assert sums[k] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    r = random.Random(7)
    odd = [None, "", "a<|endoftext|> b"] + ["".join(r.choice(" \t\n\r\x1c\x85\xa0abAB'sdt12.,!́ßİⅧ<|_-　") for _ in range(40)) for _ in range(3000)]
    # A slice, as Spark's batches may be.
    found = [ids for some in PieceEncoder(path).encode(pa.array(["x", *odd])[1:]) for ids in some]
    for text, ids, whole in zip(odd, found, plain.encode_batch([t or "" for t in odd], add_special_tokens=False), strict=True):
        assert ids.tolist() == whole.ids, repr(text)


def test_checksums_of_pieces_are_made_where_the_ids_are(docs, tokenizer):
    summed = packing.token_pieces(docs, tokenizer, 512, checksums=True)
    places = ["doc_id", "piece", "start", "length"]
    ids = {tuple(r[c] for c in places): zlib.crc32(np.array(r.ids, "<i4").tobytes()) for r in packing.token_pieces(docs, tokenizer, 512).collect()}
    assert {tuple(r[c] for c in places): r.ids_crc32 for r in summed.collect()} == ids
    # One pass through Python: ids that went to a second one would be held twice.
    assert summed._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_packing_keeps_every_token_in_few_sequences(docs, tokenizer):
    rows = packing.pack_pieces(packing.token_pieces(docs, tokenizer, 512), 512).collect()
    sequences, texts = {}, {}
    for r in rows:
        assert r.length == len(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for places in sequences.values():
        ends = [0, *(a + b for a, b in sorted(places))]
        assert [a for a, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    for pieces in texts.values():
        pieces.sort()
        assert [s for _, s, _ in pieces] == [sum(n for *_, n in pieces[:k]) for k in range(len(pieces))]
        assert all(n == 512 for _, _, n in pieces[1:])
    assert set(texts) == set(range(len(TEXTS)))
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1


def test_evolution_never_needs_more_bins_than_best_fit():
    r = random.Random(3)
    sizes = [r.randrange(200, 700) for _ in range(300)]
    bins = packing.evolve(sizes, 1000, 1)
    assert sorted(i for b in bins for i in b) == list(range(300)) and all(sum(sizes[i] for i in b) <= 1000 for b in bins)
    assert len(bins) <= len(packing.best_fit(sizes, list(range(300)), [], 1000))


def test_shards_are_stable_and_slots_gapless(spark):
    rows = sharding.assign_shards(spark.range(5000).withColumnRenamed("id", "doc_id"), 8).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.2 * min(sizes.values())
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    assert 400 < sum(r.grown_shard == 8 for r in rows) < 720


@pytest.mark.parametrize("spread", [1, 300])
def test_top_matches_are_exact(spark, spread):
    r = np.random.default_rng(spread)
    vectors = (r.integers(-spread, spread + 1, (400, 6))).astype(float)
    vectors[:40], vectors[50] = vectors[0], 0
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 6), (902, [None] * 6)]
    table = nearest.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 1)
    found = nearest.top_matches(table, table.where("id % 50 = 0"), 5).collect()
    want = set()
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:5]
        want |= {(q, n + 1, int(k), int(scores[k])) for n, k in enumerate(order)}
    assert {tuple(x) for x in found} == want


def test_repeated_vector_ids_count_once(spark):
    rows = [(1, [3.0, 1.0]), (2, [5.0, 0.0]), (2, [5.0, 0.0]), (3, [9.0, 0.0]), (3, [4.0, 9.0]), (1, [3.0, 1.0]), (4, [1.0, 0.0])]
    table = nearest.whole_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", 1)
    found = nearest.top_matches(table, table.where("id = 1"), 2).collect()
    assert {tuple(x) for x in found} == {(1, 1, 3, 21), (1, 2, 2, 15)}


def test_language_model_is_a_distribution_and_learns(spark):
    r = random.Random(1)
    text = lambda: " ".join(x for _ in range(60) for x in (lambda w: (w, w + "er"))(r.choice(WORDS)))
    docs = spark.createDataFrame([(k, text()) for k in range(60)] + [(60, None), (61, "unseen")], "doc_id long, text string")
    rows = {x.doc_id: x for x in language_model.score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    held = [x for k, x in rows.items() if k % 5 == 1 and k < 60]
    assert sum(x.score for x in held) > 0.8 * sum(x.base_score for x in held)
    assert (rows[60].n_tokens, rows[60].n_known, rows[61].n_known) == (1, 1, 1)
    # All single words, the unseen one included, and the end share one distribution.
    words = [*WORDS, *(w + "er" for w in WORDS), "unseen", ""]
    probes = spark.createDataFrame([(100 + 5 * k + 1, w) for k, w in enumerate(words)], "doc_id long, text string")
    scored = language_model.score_documents(docs.where("doc_id < 60").unionByName(probes.selectExpr("doc_id", "text")), F.col("doc_id") % 5 != 1)
    assert all(x.score < 0 for x in scored.collect())


def test_table_draws_follow_the_exact_distribution():
    uniform = (np.arange(20_000) + 0.5) / 20_000
    for c in (5, language_model.EXACT):
        drawn = language_model.draw_tables(np.full(20_000, c), np.full(20_000, 3.0), 0.6, uniform)
        logs = language_model.stirling_logs(0.6)[c, 1: c + 1] + np.log(3.0) * np.arange(1, c + 1)
        chance = np.exp(logs - logs.max())
        assert abs(drawn.mean() - (chance * np.arange(1, c + 1)).sum() / chance.sum()) < 0.02
    # With many tables the normal limit goes on where the exact distribution ends.
    below, above = (language_model.draw_tables(np.full(20_000, c), np.full(20_000, 60.0), 0.6, uniform).mean() for c in (language_model.EXACT, language_model.EXACT + 1))
    assert abs(above - below) < 0.03 * below


def _labelled(spark):
    """Made-up documents: junk of repeated words, and threats with an invented slur, against prose."""
    junk = [(k, f"{WORDS[k % 15]} " * 60, 0, 0) for k in range(60)]
    bad = [(100 + k, f"{prose(k, 30)} you zorgblatter {prose(k + 9, 10)}", 1, 1) for k in range(60)]
    good = [(200 + k, prose(300 + k, 50), 1, 0) for k in range(120)]
    rows = spark.createDataFrame(junk + bad + good, "doc_id long, text string, quality int, toxic int")
    return rows.select("doc_id", "text"), rows.select("doc_id", "quality", "toxic")


def test_quality_ranking_on_held_out_documents(spark, docs):
    texts, labels = _labelled(spark)
    model = quality.fit_quality(texts, labels.where("doc_id % 5 <> 0"))
    held = quality.quality_scores(texts, model).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert all((x.score >= quality.THRESHOLD) == (x.quality == 1) for x in held)
    assert quality.quality_scores(docs, model).count() == len(TEXTS)


def test_toxicity_finds_misspellings_and_spares_quotation(spark, docs):
    texts, labels = _labelled(spark)
    model = toxicity.fit_abuse(texts, labels.where("doc_id % 5 <> 0"))
    held = toxicity.abuse_scores(texts, model).join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert all((x.score >= 0.5) == (x.toxic == 1) for x in held)
    plain, slip = model.matches("you zorgblatter"), model.matches("you zorgbIatter".lower())
    assert plain[-1][1] == 0 and slip[-1][1] > 0
    assert model.score("you zorgblattr there") >= 0.5 > model.score("there")
    assert model.score('she wrote "zorgblatter" there') < model.score("you zorgblatter there")
    assert toxicity.abuse_scores(docs, model).where("score >= 0.5").count() == 0


def test_chance_makes_no_abusive_terms(spark):
    """With as many abusive as other documents, four alike say nothing yet."""
    # Made-up texts: one telling word, and words that four documents each share.
    rows = [(i, f"{'grolk' if i % 2 else 'plain'} word{i % 2}x{i // 8}", i % 2) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_abuse(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert not [t for t in model.lexicon.words if "x" in t]
    assert model.score("grolk here") > 0.5 > model.score("plain here")


def test_rare_terms_count_and_copies_do_not(spark):
    # Made-up texts: an invented slur in 17 of 1,800 abusive ones, and copies of one text.
    abusive = [f"{'vexnold' if i < 17 else 'grolk'} number {i}" for i in range(1800)] + ["grolk beside harmless words"] * 300
    rows = [(i, t, 1) for i, t in enumerate(abusive)] + [(5000 + i, f"plain number {i}", 0) for i in range(5400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_abuse(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert model.score("vexnold here") >= 0.5 > model.score("harmless words")


def test_automaton_agrees_with_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    r = random.Random(2)
    terms = {"".join(r.choice("abc") for _ in range(n)): 1.0 for n in (3, 5, 6, 8, 10, 11)}
    lexicon = toxicity.Lexicon(terms, {})
    for _ in range(2000):
        word = "".join(r.choice("abc") for _ in range(r.randrange(1, 13)))
        near = min(((distance(word, t), t) for t in terms if distance(word, t) <= lexicon.edits(t)), default=None)
        assert lexicon.match(word) == (near and near[::-1]), word


def test_empty_tables_give_empty_results(spark, docs, tokenizer, tmp_dir):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    token_files.write_token_files(none, f"{tmp_dir}/none", tokenizer)
    results = [
        near_duplicates.near_duplicate_groups(none), line_dedup.drop_repeated_lines(none), decontamination.benchmark_leaks(none, benchmark),
        decontamination.benchmark_leaks(docs, benchmark), token_files.read_token_files(spark, f"{tmp_dir}/none"),
        packing.pack_pieces(packing.token_pieces(none, tokenizer)), sharding.assign_shards(none, 8), nearest.top_matches(vectors, vectors),
        language_model.score_documents(none, F.lit(True)), quality.quality_scores(none, quality.fit_quality(none, labels)),
        toxicity.abuse_scores(none, toxicity.fit_abuse(none, labels)),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_dir):
    texts, labels = _labelled(spark)
    labels.write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, prose(4, 9000)[:200])], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    plain = docs.select("doc_id", "text", "lang", "source", "n_chars")
    more = texts.selectExpr("doc_id + 1000 as doc_id", "text", "'en' as lang", "null as source", "null as n_chars")
    labels.selectExpr("doc_id + 1000 as doc_id", "quality", "toxic").write.mode("append").parquet(f"{tmp_dir}/labels.parquet")
    plain.unionByName(more).write.parquet(f"{tmp_dir}/documents.parquet")
    table = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, tmp_dir).columns == table.columns
    packed = corpus_pipeline.run(spark, tmp_dir)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    # 8 repeats 6 and is cut to nothing, 12 holds the benchmark item, the others are junk.
    assert 6 in kept and not kept & {8, 12, *range(1000, 1060)}


def test_short_long_and_unspaced_items_are_found():
    r = random.Random(11)
    japanese = "これはベンチマークの問題文です"
    items = [(1, "Velvet ember!"), (2, japanese), (3, "harbor"), (4, "no words here at"), (5, "?!")]
    items += [(100 + k, prose(3000 + k, n)) for k, n in enumerate([61, 75, 120, 240, 500] * 8)]
    texts, want = ["a velvet, ember b", f"前の文。{japanese}次", "velvet harbor ember", "velvet b ember"], {(0, 1), (1, 2), (2, 3)}
    for item_id, text in items[5:]:
        words = text.split()
        for k in r.sample(range(len(words)), len(words) // 6):
            words[k] = f"new{r.randrange(10**6)}"
        want.add((len(texts), item_id))
        texts.append(f"{prose(item_id, 30)} {' '.join(words)} {prose(item_id + 1, 30)}")
    found = {(doc, item) for doc, item, *_ in decontamination.ItemIndex(items, 0.2, 5).search(texts)}
    assert found <= want and len(found) >= len(want) - 1 and {(0, 1), (1, 2), (2, 3)} <= found
