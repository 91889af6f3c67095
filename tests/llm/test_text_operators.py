"""Corpus operators on small made-up texts, against brute force, odd rows included."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.llm import byte_repeats, line_runs, near_copies, packing, quality, secret_scan, source_mix, subwords, toxicity
from taxilens.llm.rows import ROW, picked

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, TEXT string"


def documents(spark, texts, ids=None, sources=None):
    """Documents, with one more column whose name differs from ``text`` in case only."""
    ids = ids or range(len(texts))
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, None if t is None else len(t), "other") for i, t, s in zip(ids, texts, sources)], SCHEMA)


def prose(words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(words))


ODD = [None, "", " \n\t", "é" * 300, "word", "x" * 3000]


def test_bytes_that_stand_earlier_go(spark):
    a, b = prose(80, 1), prose(60, 2)
    texts = [a, b + a[:150] + "!", "ü" + a[50:260] + b[:99], a, a[100:230] * 3, *ODD, *ODD, "ab" * 400]
    order = list(range(len(texts)))
    random.Random(3).shuffle(order)
    got = {r["id"]: r for r in byte_repeats.drop_repeated_bytes(documents(spark, [texts[i] for i in order], order)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        assert bytes(got[i]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert len(got[i]["removed"]) == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()


def test_suffixes_sort_as_python_sorts_them():
    pick = np.random.default_rng(4)
    data = pick.integers(97, 99, 700).astype(np.uint8)
    starts = pick.permutation(600)[:500]
    order, equal = byte_repeats.suffix_order(data, byte_repeats.prefix_hashes(data), np.sort(starts), 100)
    strings = [data[s : s + 100].tobytes() for s in order]
    assert strings == sorted(strings)
    assert equal.tolist() == [False] + [x == y for x, y in zip(strings, strings[1:])]


def test_repeated_runs_of_lines_go(spark):
    long, short = prose(60, 5), [prose(20, s) for s in (6, 7, 8)]
    run = "\n".join(short)
    texts = [long + "\nend", "begin\n" + long, run, "a\n\n" + run + "\nz", short[0] + "\nb\n" + short[1], *ODD]
    got = {r["doc_id"]: r for r in line_runs.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got[0]["text"] == texts[0] and got[2]["text"] == run
    assert got[1]["text"] == "begin" and got[1]["n_removed"] == 1
    assert got[3]["text"] == "a\n\nz" and got[3]["n_lines"] == 6
    assert all(got[i]["text"] == texts[i] for i in range(4, len(texts)))


def test_lines_go_when_their_passage_begins_and_ends_inside_other_lines(spark):
    lines, before, after = [prose(20, 21), prose(21, 22)], prose(6, 23), prose(6, 24)
    passage = "\n".join([before, *lines, after])
    short = "\n".join([before[-9:], *lines, after[:9]])
    texts = ["one " + passage + " two", *lines, "three four " + passage + " five\nsix", "seven " + short + " eight"]
    got = {r["doc_id"]: r for r in line_runs.drop_repeated_lines(documents(spark, texts)).collect()}
    assert got[3]["text"] == f"three four {before}\n{after} five\nsix" and got[3]["n_removed"] == 2
    assert all(got[i]["text"] == texts[i] for i in (0, 1, 2, 4))


def test_repeated_lines_equal_a_search_over_all_pairs_of_equal_lines(spark):
    pick = random.Random(41)
    pool = [prose(n, 100 + n) for n in (4, 9, 13, 17, 22, 26, 30, 60)] * 2
    texts = []
    for i in range(60):
        lines = []
        for part in range(pick.randint(1, 3)):
            first = pick.randrange(8)
            run = [line + pick.choice(["", " ", "\t", "\r"]) for line in pool[first : first + pick.randint(1, 6)]]
            # Made-up words at the ends: there a line is equal in part only.
            run[0] = f"new{i}a{part} " + " ".join(run[0].split()[pick.randint(1, 3) :]) if pick.random() < 0.6 else run[0]
            run[-1] = " ".join(run[-1].split()[: -pick.randint(1, 3)]) + f" new{i}b{part}" if pick.random() < 0.6 else run[-1]
            lines += [*run, "", f"new{i}c{part}"]
        texts.append("\n".join(lines))
    words, places = [t.split() for t in texts], {}
    for i, text in enumerate(texts):
        start = 0
        for number, line in enumerate(text.split("\n")):
            if line.split():
                places.setdefault(line.strip(), []).append((i, start, number))
                start += len(line.split())

    def common(a, at, b, bt, step):
        n = 0
        while 0 <= at + n * step < len(a) and 0 <= bt + n * step < len(b) and a[at + n * step] == b[bt + n * step]:
            n += 1
        return n

    gone = {i: set() for i in range(len(texts))}
    for same in places.values():
        for k, (i, at, number) in enumerate(same):
            if any(common(words[i], at, words[j], bt, 1) + common(words[i], at - 1, words[j], bt - 1, -1) >= 50 for j, bt, _ in same[:k]):
                gone[i].add(number)
    want = {i: "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone[i]) for i, text in enumerate(texts)}
    rows = documents(spark, texts).withColumn("n_removed", F.lit("other"))
    got = {r[0]: (r[1], r[-1]) for r in line_runs.drop_repeated_lines(rows).collect()}
    assert got == {i: (want[i], len(gone[i])) for i in want}
    assert 40 < sum(map(len, gone.values())) < sum(map(len, places.values())) - 40


def test_near_copies_form_groups_and_others_do_not(spark):
    a, b = prose(300, 9).split(), prose(300, 10)
    changed = [*a[:150], "new", *a[151:]]
    texts = [" ".join(a), b, " ".join(changed), " ".join(a), " ".join(a[:150]) + " " + b[:600], *ODD]
    got = {r["id"]: (r["class_id"], r["kept"]) for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert got[2] == (0, False) and got[3] == (0, False)
    assert all(got[i] == (i, True) for i in range(len(texts)) if i not in (2, 3))


def test_near_copies_are_found_among_many_texts_that_are_almost_as_similar(spark):
    base, pick, texts = prose(600, 11).split(), random.Random(12), []

    def changed(words, times):
        words = list(words)
        for at in pick.sample(range(len(words)), times):
            words[at] = f"new{pick.random()}"
        return words

    for _ in range(150):
        core = changed(base, 5)
        texts += [" ".join(changed(core, 3)), " ".join(changed(core, 3))]
    got = {r["id"]: r["class_id"] for r in near_copies.near_copies(documents(spark, texts)).collect()}
    runs = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in map(str.split, texts)]
    alike = [[len(a & b) / len(a | b) for b in runs] for a in runs]
    assert 0.75 < np.median(alike) < 0.79
    sure = [(i, j) for i in range(len(texts)) for j in range(i) if alike[i][j] >= 0.83]
    assert len(sure) >= 150 and [p for p in sure if got[p[0]] != got[p[1]]] == []
    assert len(set(got.values())) > 100


def test_a_mix_meets_its_targets(spark):
    texts = [prose(10 + i % 50, i) for i in range(300)] + ODD
    sources = [("a", "b", None)[i % 10 % 3] if i % 10 < 3 else "hot" for i in range(len(texts))]
    plan = source_mix.MixPlan(block_words=200, shard_words=1000)
    rows = source_mix.mix(documents(spark, texts, sources=sources), plan=plan).collect()
    again = source_mix.mix(documents(spark, texts, sources=sources), plan=plan).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == len(texts)
    taken = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^ \t-\r]+", texts[r["id"]] or ""))
        words = sum(d["words"] for d in r["draws"])
        assert words <= 3 * r["size"]
        source = r["source_size"], r["target"]
        taken[source] = taken.get(source, 0) + words
    assert {s: w for s, w in taken.items() if abs(w - s[1]) > 1} == {}
    mixed = source_mix.mixed_documents(documents(spark, texts, sources=sources), plan=plan)
    assert mixed.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    drawn = mixed.collect()
    assert all(r["text"] == texts[r["doc_id"]] for r in drawn)
    # Only the document in which a source's target ends is taken whole or not at all.
    longest = max(len((t or "").split()) for t in texts)
    assert abs(sum(len((r["text"] or "").split()) for r in drawn) - sum(taken.values())) <= len(taken) * longest / 2


def test_targets_stop_at_three_times_the_source():
    assert source_mix.source_targets([100, 10, 1], source_mix.MixPlan()) == [78.0, 30.0, 3.0]


def test_shards_keep_many_blocks_however_large_the_corpus_is():
    plan = source_mix.MixPlan()
    assert source_mix.shard_count(50_000_000, plan.block_words, plan) == 5
    words = 16_000_000_000_000
    block = words // source_mix.MAX_BLOCKS
    assert words / source_mix.shard_count(words, block, plan) / block >= plan.shard_words // plan.block_words
    assert source_mix.shard_count(0, plan.block_words, plan) == 1


def test_shard_quotas_add_up():
    blocks = np.array([7, 0, 90])
    quotas = source_mix.shard_quotas(blocks, 9, np.random.default_rng(1))
    assert quotas.sum(0).tolist() == blocks.tolist() and quotas.sum(1).max() <= 12


def test_packing_keeps_every_token_once_and_fits(spark):
    sizes = [*range(0, 900, 7), 5000, None, 64, 64]
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, length long").withColumn(ROW, F.monotonically_increasing_id())
    rows = packing.pack(items, (64, 128, 512), group_pieces=40).collect()
    covered, used = {}, {}
    for r in rows:
        covered[r["id"]] = covered.get(r["id"], 0) + r["length"]
        if r["length"]:
            used.setdefault((r["sequence"], r["capacity"]), []).append((r["offset"], r["length"]))
    assert covered == {i: n or 0 for i, n in enumerate(sizes)}
    for (_, capacity), pieces in used.items():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= capacity
        assert capacity == min(c for c in (64, 128, 512) if c >= ends[-1])
    assert sum(covered.values()) > 0.9 * sum(c for _, c in used)


def test_secrets_are_found_and_told_from_examples(spark):
    # Made-up credentials.
    key, own = "AKIA" + "Q7" * 10, "zX9" * 9
    texts = [f"é🙂 Password = '{own}' {key}", f"see {key}", f"{key} api_key:short token: abcdef", "f" * 24 + " " + "kQ4-" * 6, *ODD]
    found = secret_scan.secrets(documents(spark, texts, sources=[f"o{i}" for i in range(len(texts))])).collect()
    got = {(r["id"], r["kind"], r["start"], r["end"]): (r["owners"], r["live"]) for r in found}
    assert got[0, "access", 44, 68] == (3, False)
    assert got[0, "assign", 3, 42] == (1, True)
    assert got[3, "hex", 0, 24][1] and got[3, "opaque", 25, 49] == (1, True)
    assert {k[:2] for k in got} == {(0, "assign"), (0, "access"), (1, "access"), (2, "access"), (2, "assign"), (3, "hex"), (3, "opaque")}


def labelled(spark, bad):
    texts = [prose(60, i) + (bad if i % 3 == 0 else "") for i in range(240)]
    docs = documents(spark, texts + ODD, [*range(240), *range(1000, 1000 + len(ODD))])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(160)] + [(None, 1), (5, None)], "id long, label int")
    return docs, labels


def test_toxicity_carries_over_to_misspelt_words(spark):
    docs, labels = labelled(spark, " you grobnik grobnik")
    model = toxicity.fitted(picked(docs, id="doc_id", text="text").drop(ROW), labels)
    judged = picked(docs, id="doc_id", text="text").select("id", model.score(F.col("text")).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["id"] % 3 == 0) for r in judged if 160 <= r["id"] < 240]) > 0.9
    assert all(0 <= r["p"] <= 1 for r in judged)
    new = spark.createDataFrame([(prose(60, 999) + " you grobniks grobnikk",)], "text string")
    assert new.select(model.score(F.col("text"))).first()[0] > 0.5


def test_toxicity_learns_words_that_few_toxic_texts_have(spark):
    # The insults are made up for the test; each stands in 1% of the toxic texts. Other texts have a harmless word like them.
    def word(seed):
        return "".join(random.Random(seed).choices("klmnopqrstuvwxyz", k=8))

    texts = [prose(30, i) + f" {word(i // 3 % 100 if i % 3 == 0 else 1000 + i)}" * 2 for i in range(3600)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(3600)], "id long, label int")
    model = toxicity.fitted(picked(documents(spark, texts), id="doc_id", text="text").drop(ROW), labels)
    new = spark.createDataFrame([(i, prose(30, 9000 + i) + f" {word(i if i < 50 else 9000 + i)}" * 2) for i in range(100)], "id long, text string")
    judged = new.select("id", model.score(F.col("text")).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["id"] < 50) for r in judged]) > 0.9


def test_toxicity_training_takes_less_memory_than_its_features(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(400)]
    texts = [" ".join(pick.sample(words, 120)) for _ in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1500)], "id long, label int")
    docs = picked(documents(spark, texts), id="doc_id", text="text").drop(ROW)
    tracemalloc.start()
    try:
        toxicity.fitted(docs, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # A word of 8 letters has 22 n-grams with the blanks around it; each is a bucket and a share of 4 bytes.
    assert most < 1500 * 120 * 22 * 8


def test_entries_in_parts_are_a_matrix(monkeypatch):
    monkeypatch.setattr(subwords, "PART", 7)
    pick = np.random.default_rng(6)
    dense = (pick.integers(1, 9, (30, 12)) * (pick.random((30, 12)) < 0.3)).astype(np.float32)
    dense[[0, 11, 12, 29]], dense[5], dense[:, 4] = 0, 1, 0
    row, column = np.nonzero(dense)
    some = subwords.Entries.unfilled(np.searchsorted(row, np.arange(31)), len(row))
    some.column[:], some.value[:] = column, dense[row, column]
    turned = some.transposed(12)
    assert some.times(np.arange(12.0)).tolist() == (dense @ np.arange(12.0)).tolist()
    assert turned.times(np.arange(30.0)).tolist() == (dense.T @ np.arange(30.0)).tolist()
    assert turned.column.tolist() == np.nonzero(dense.T)[1].tolist()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_toxicity_without_labels_of_both_kinds_rejects_nothing(spark, labels):
    docs = documents(spark, ["a b", None])
    model = toxicity.fitted(picked(docs, id="doc_id", text="text").drop(ROW), spark.createDataFrame(labels, "id long, label int"))
    assert all(r[0] < 0.5 for r in picked(docs, text="text").select(model.score(F.col("text"))).collect())


def test_quality_classifiers_teach_each_other(spark):
    docs, labels = labelled(spark, " !!! ### !!! BUY BUY" * 4)
    rows = picked(docs, id="doc_id", text="text", lang="lang", source="source")
    model = quality.co_train(rows.drop(ROW), labels.withColumn("label", 1 - F.col("label")))
    judged = rows.select("id", model.score(F.col("text"), F.col("lang"), F.col("source")).alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["id"] % 3 != 0) for r in judged if 160 <= r["id"] < 240]) > 0.9


def test_operators_take_empty_tables(spark):
    none = documents(spark, [])
    assert byte_repeats.drop_repeated_bytes(none).count() == 0
    assert line_runs.drop_repeated_lines(none).count() == 0
    assert near_copies.near_copies(none).count() == 0
    assert source_mix.mixed_documents(none).count() == 0
    assert secret_scan.secrets(none).count() == 0
    assert packing.pack(picked(none, id="doc_id", length="n_chars")).count() == 0




def test_quality_of_ids_that_are_all_multiples_and_of_no_documents(spark):
    texts = [f"clear and useful {word}" if i % 2 else f"buy cheap {word} now" for i, word in enumerate(prose(240, 31).split())]
    rows = spark.createDataFrame([(4 * i, t, "en", "web", i % 2) for i, t in enumerate(texts)], "id long, text string, lang string, source string, label int")
    model = quality.co_train(rows.drop("label"), rows.select("id", "label").where("id % 12 != 0"))
    scored = rows.select("label", model.score(F.col("text"), F.col("lang"), F.col("source")).alias("score")).collect()
    assert sum((r["score"] > 0.5) == r["label"] for r in scored) > 0.95 * len(scored)
    none = rows.where("id < 0")
    assert none.select(quality.co_train(none.drop("label"), none.select("id", "label")).score(F.col("text"), F.col("lang"), F.col("source"))).count() == 0


@pytest.mark.parametrize("pieces, lengths, most", [([3000] * 40, (3000, 8192), 120_000), ([3000] * 10 + [2192] * 10, (3000, 8192), 81_920), ([700] * 11, (512, 1024, 8192), 8192), ([], (512,), 0)])
def test_sequence_lengths_suit_the_pieces(pieces, lengths, most):
    where, offset, capacity = packing.best_fit(pieces, lengths)
    assert sum(capacity) <= most
    for k, length in enumerate(capacity):
        inside = sorted((offset[i], pieces[i]) for i in range(len(pieces)) if where[i] == k)
        assert [at for at, _ in inside] == [sum(n for _, n in inside[:j]) for j in range(len(inside))]
        assert length in lengths and sum(n for _, n in inside) <= length
