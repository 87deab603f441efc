"""Operators on documents against brute force, exact round trips and held-out accuracy."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dotsearch.llm import (decontaminate, language_id, line_rules, near_dedup, packing, quality_model, queries, sharding,
                           token_counts)
from spark_fixtures import data_dir

ODD = [None, "", " \n\t ", "one", "one two", "a b c d e " * 40, "x" * 50_000, "Ünï cödé 日本語 😀", "a\n\na\nb", "a\n\na\nb"]


def prose(seed, n=60):
    """Random words made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(3, 8))) for _ in range(n))


def test_shards_hold_every_record_once(make_docs, scratch):
    docs = make_docs(ODD + [prose(i) for i in range(90)])

    def shuffled(rows):
        return sharding.shuffle_into_shards(rows, sharding.record_bytes(F.col("text")), 7, bucket_bytes=5000)

    got = sharding.write_shards(shuffled(docs), f"{scratch}/shards")
    assert got.columns == [*docs.columns, "shard", "slot"]
    rows = got.toPandas()
    assert sorted(rows["doc_id"]) == list(range(100))
    assert dict(zip(rows["doc_id"], rows["text"]))[7] == ODD[7]
    sizes = rows.groupby("shard")["slot"].apply(sorted)
    assert all(s == list(range(len(s))) for s in sizes) and {len(s) for s in sizes} == {14, 15}
    # the seed fixes the order, whatever the partitions
    again = shuffled(docs.repartition(13, "text")).toPandas().sort_values("doc_id")
    assert again[["shard", "slot"]].to_numpy().tolist() == rows.sort_values("doc_id")[["shard", "slot"]].to_numpy().tolist()
    assert sharding.write_shards(shuffled(docs.limit(0)), f"{scratch}/empty").count() == 0


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_counts_match_brute_force(make_docs):
    texts = ODD + ["# a | b\n# a | b\nc <d> & e", "a b c d e f a b c d e g"]
    rows = line_rules.judge_documents(make_docs(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts_by_hand(texts[r.doc_id])


def test_furniture_lines_go_and_depleted_documents_with_them(make_docs):
    menu = "home products about contact privacy terms imprint help jobs press"
    good = [f"{menu}\n{prose(i)}" for i in range(30)]
    copies = [prose(99) + "\n" + prose(98)] * 40
    docs = make_docs(good + [menu + "\nok " + str(i) for i in range(20)] + copies)
    kept = {r.doc_id: r.text for r in line_rules.filter_documents(docs).collect()}
    assert set(kept) == {*range(30), *range(50, 90)}
    assert kept[0] == good[0] and all(kept[i] == prose(i) for i in range(1, 30))


@pytest.mark.parametrize("blank", ["\r", "\t", "\v\r", " "])
def test_blank_lines_are_no_furniture(make_docs, blank):
    texts = [f"{prose(i, 12)}\r\n{blank}\n{blank}\n{prose(100 + i, 12)}\r" for i in range(30)]
    kept = {r.doc_id: r.text for r in line_rules.filter_documents(make_docs(texts)).collect()}
    assert kept == dict(enumerate(texts))


def test_furniture_does_not_depend_on_the_size_of_the_host(make_docs):
    notice = "all rights reserved by the publisher of these pages"
    few = [f"{notice}\n{prose(i)}" for i in range(11)]
    docs = make_docs(few + [prose(i) for i in range(11, 300)])
    kept = {r.doc_id: r.text for r in line_rules.filter_documents(docs).collect()}
    assert len(kept) == 300 and kept[0] == few[0] and all(kept[i] == prose(i) for i in range(1, 300))


def groups_by_hand(texts):
    """(set size, smallest document linked) per text, over pairs of words at 80 percent."""
    def pairs(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return set(zip(w, w[1:])) if len(w) > 1 else set(map(tuple, [w])) if w else set()

    sets = [pairs(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_brute_force(make_docs):
    rng = random.Random(5)
    texts = list(ODD)
    for seed in range(12):
        words = prose(seed, 80).split()
        for _ in range(12):
            texts.append(" ".join(rng.choice(words) if rng.random() < 0.05 else w for w in words))
    texts += texts[20:24]
    docs = make_docs(texts)
    rows = near_dedup.near_duplicates(docs, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_by_hand(texts)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("edit", ["replace", "leave out", "insert"])
def test_large_groups_of_near_copies_match_brute_force(make_docs, edit):
    """Copies of one text on both sides of the threshold, most of which are linked with few others."""
    rng = random.Random(6)
    words = prose(1, 150).split()
    new = {"replace": lambda w: prose(rng.random(), 1), "leave out": lambda w: "", "insert": lambda w: f"{w} {prose(rng.random(), 1)}"}
    texts = []
    for _ in range(600):
        share = rng.choice([0.03, 0.06, 0.08])
        texts.append(" ".join(new[edit](w) if rng.random() < share else w for w in words))
    rows = near_dedup.near_duplicates(make_docs(texts), shingle_words=2, small_bucket=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_by_hand(texts)


def test_one_document_of_each_group_stays(make_docs):
    docs = make_docs([None, "", prose(1), prose(1), prose(2), prose(3) + " end", prose(3)])
    repeated = docs.unionByName(docs.filter("doc_id IN (1, 2, 4)"))
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(repeated).collect()) == [0, 1, 2, 4, 5]


def test_benchmark_passages_are_found_within_the_edit_budget(spark, make_docs):
    items = [prose(i, 20) for i in range(6)]
    changed = items[2][:50] + "zz" + items[2][52:]
    texts = ODD + [prose(50) + "\n" + items[0].upper().replace(" ", ",  ") + " " + prose(51), items[1], changed,
                   prose(52) + items[3][:60], prose(53)]
    bench = spark.createDataFrame([*enumerate(items), (6, None), (7, ""), (8, "one"), (9, items[0])], "item_id long, text string")
    docs = make_docs(texts)
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_matches(docs, bench, block_bytes=300).collect()}
    assert found == {(10, 0): 0, (11, 1): 0, (12, 2): 2, (3, 8): 0, (4, 8): 0}
    assert decontaminate.drop_contaminated(docs, bench).count() == len(texts) - 3


def edits_by_hand(passage, region):
    """Fewest edits of the passage anywhere in the region, and the first place where such an occurrence ends."""
    row = [0] * (len(region) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, x in enumerate(region, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != x)))
        row = new
    return min(row), row.index(min(row))


def test_alignments_match_the_plain_table():
    rng = random.Random(2)
    for _ in range(300):
        passage = bytes(rng.choices(b"abc", k=rng.randint(1, 90)))
        region = bytearray(rng.choices(b"abc", k=20)) + passage + bytearray(rng.choices(b"abc", k=20))
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(region))
            region[at:at + rng.randint(0, 1)] = rng.choice([b"", b"a", b"x"])
        edits, end = edits_by_hand(passage, region)
        found = decontaminate.align(passage, bytes(region), 5)
        assert (found[0] if found else None) == (edits if edits <= 5 else None)
        assert not found or found[0] == 0 or found[1] == end


def test_typographic_marks_count_as_plain_ones(spark, make_docs):
    item = "It's what the author's friends' children's teachers said: \"that isn't so\" - and they weren't wrong."
    text = item.replace("'", "\u2019").replace('"', "\u201d").replace(" - ", "\u2009\u2014\u00a0")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.edits for r in decontaminate.benchmark_matches(make_docs([text, prose(1)]), bench).collect()] == [0]


def test_short_passages_are_found_word_for_word(spark, make_docs):
    docs = make_docs(["So: who wrote  Faust? Nobody knows.", "who wrote fausto", "awho wrote faust", "who wrote Faust", "faust"])
    bench = spark.createDataFrame([(1, "Who wrote Faust?"), (2, "Faust")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert found == {(0, 1, 3, 18, 0), (0, 2, 13, 18, 0), (2, 2, 11, 16, 0), (3, 1, 0, 15, 0), (3, 2, 10, 15, 0), (4, 2, 0, 5, 0)}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {1, 2, 4}


def test_packing_places_every_token_once(make_docs):
    path = queries.tokenizer_file(queries.WORD_TOKENIZER)
    texts = ODD + ["It's I'LL <|endoftext|> ΟΔΟΣ K 각 12a.b,"] + [prose(i, 5 * i) for i in range(40)]
    rows = packing.pack_documents(make_docs(texts), path, 2, capacity=256, group_tokens=3000).toPandas()
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(path)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == whole.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert set(pieces["doc_tokens"]) == {len(ids)}
    rows["length"] = rows["ids"].map(len) // 4
    assert (rows.sort_values("offset").groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() == 256


def test_token_counts_match_the_unigram_tokenizer(make_docs):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = token_counts.unigram_vocabulary(queries.tokenizer_file(queries.PIECE_MODEL))
    exact = Tokenizer(models.Unigram([("<unk>", vocabulary[-1][1]), *vocabulary], unk_id=0, byte_fallback=False))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ODD + ["😀👍x😀 😀😀", "a\x1cb", *(prose(i) for i in range(20))]
    for r in token_counts.count_tokens(make_docs(texts), vocabulary).collect():
        assert r.n_tokens == len(exact.encode(re.sub(r"[\t\n]", " ", texts[r.doc_id] or "")).ids)


def test_language_and_quality_on_held_out_labels(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    languages = queries.document_languages(spark, folder).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    quality = queries.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_rare_languages_and_copies_in_the_training_sample(make_docs):
    # the languages and texts are made up for the test
    common = make_docs([prose(i) for i in range(3000)] + [prose(0)] * 3000)
    rare = make_docs([f"жук {i} " * 20 for i in range(3)], lang="rare")
    sample = language_id.training_sample(common.union(rare), most=40)
    assert Counter(lang for lang, _ in sample) == {"en": 37, "rare": 3}
    assert len({tuple(found) for _, found in sample}) == 40
    assert language_id.train_network(common.union(rare), most=40).labels == ["en", "rare"]


def test_training_windows_come_from_the_whole_text(make_docs):
    texts = [prose(i, 2000) for i in range(30)]
    wholes = [language_id.windows(t) for t in texts]
    places = set()
    for _, found in language_id.training_sample(make_docs(texts)):
        own = next([w.tobytes() for w in whole] for whole in wholes if found[0] in {w.tobytes() for w in whole})
        places |= {own.index(w.ljust(language_id.WINDOW, b"\0")) for w in found}
        assert len(set(found)) == 4
    assert min(places) < 8 and max(places) > 40


def test_signs_that_are_no_letters_have_no_language(make_docs):
    docs = make_docs(["½ ² ① 12 _!", "some words"])
    found = language_id.identify_languages(docs, language_id.train_network(docs)).collect()
    assert [r.lang_pred for r in found] == ["und", "en"]


def test_a_repeated_document_does_not_change_the_quality_model(spark, make_docs):
    docs = make_docs([prose(i) if i % 2 else "# | " * i for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    hot = docs.union(docs.filter("doc_id = 3").crossJoin(spark.range(2000)).drop("id"))
    models = [quality_model.train_quality(d, labels.union(labels)) for d in (docs, hot)]
    assert np.allclose(models[0].weights, models[1].weights) and np.allclose(models[0].mean, models[1].mean)


def test_learned_operators_on_odd_rows(spark, make_docs):
    docs = make_docs(ODD)
    found = {r.doc_id: r for r in language_id.identify_languages(docs, language_id.train_network(docs)).collect()}
    assert found[0].lang_pred == found[2].lang_pred == "und" and found[3].lang_pred == "en"
    assert language_id.train_network(docs.limit(0)) is None
    labels = spark.createDataFrame([(3, 1), (4, None)], "doc_id long, quality int")
    scores = quality_model.score_quality(docs, quality_model.train_quality(docs, labels)).collect()
    assert [r.score for r in scores] == [1.0] * len(ODD)


@pytest.mark.parametrize("x, y, level", [([1, 2, 3], [0, 1, 0], [0, 0.5]), ([3, 1], [1, 0], [0, 1])])
def test_isotonic_levels(x, y, level):
    assert quality_model.isotonic(np.array(x, float), np.array(y, float))[1].tolist() == level
