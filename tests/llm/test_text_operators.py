"""Text operators on small made-up rows, against plain Python versions of what they compute."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.chat_format import format_conversations, loss_text, parsed_turns
from orderlake.llm import decontamination
from orderlake.llm.decontamination import ItemIndex, fewest_edits, find_benchmark_items, plain_texts
from orderlake.llm.fingerprints import containment, distinct_shingles, fingerprint, merge_fingerprints, resemblance
from orderlake.llm.licences import FAMILIES, UNKNOWN, fit_licences, licence_statements, training_windows
from orderlake.llm.licences import terms as licence_terms
from orderlake.llm.line_dedup import drop_lines, repeated_lines
from orderlake.llm.near_duplicates import near_duplicates
from orderlake.llm.packing import pack_documents, packing_patterns
from orderlake.llm.repeated_passages import repeated_passages
from orderlake.llm.toxicity import fit_severity, rate_toxicity
from orderlake.llm.url_rules import filter_urls, site_rule

DOC = "doc_id long, text string"
TOKENIZER = f"{os.environ.get('TOKENIZER_DIR', '')}/word_bpe_49k.json"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def shingles(text: str | None, size: int) -> set:
    w = (text or "").split()
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@pytest.fixture(scope="module")
def docs(spark):
    """A base text, edited copies of it, exact copies, and odd rows."""
    base = words(120, 1)
    rows = [(k, " ".join(base[:k] + words(k % 7, k) + base[k + k % 3 :])) for k in range(1, 40)]
    rows += [(50, " ".join(base)), (51, " ".join(base)), (60, None), (61, ""), (62, " \n "), (63, "one"), (64, "one")]
    return spark.createDataFrame(rows, DOC).selectExpr("*", "'x' as id", "1 as bands")


@pytest.mark.parametrize("slice_shingles", [3_000_000, 500])
def test_near_duplicates_equal_brute_force(docs, slice_shingles):
    texts = {r.doc_id: r.text for r in docs.collect()}
    sets = {d: shingles(t, 3) for d, t in texts.items()}
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates(docs, shingle_words=3, min_percent=85, slice_shingles=slice_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        d: (len(sets[d]), label[d], label[d] == d) for d in sets
    }


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOC)
    assert near_duplicates(empty).count() == 0
    assert repeated_lines(empty).count() == 0
    assert repeated_passages(empty).count() == 0
    assert pack_documents(empty, TOKENIZER, 2).count() == 0
    assert find_benchmark_items(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert fit_severity(spark.createDataFrame([], "grade int, text string")) is None


def test_packing_holds_every_id_once(docs):
    rows = pack_documents(docs, TOKENIZER, 2, capacity=64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    totals = {r.doc_id: r.doc_tokens for r in rows}
    assert sum(totals.values()) == sum(r.length for r in rows) and totals[60] == totals[61] == 1
    assert sorted(packing_patterns({3: 2, 1: 3}, 4)) == [((1,), 1), ((3, 1), 2)]


def test_repeated_lines_keep_the_earliest(spark):
    rows = [
        (1, "a b c d e f\nshort line\na b c d e f"),
        (2, "A  b c d\te f\nshort line\na b x d e f"),
        (3, "a b c d e f g\nz y x w v u\n"),
        (4, "a b c d e f"),
        (5, None),
    ]
    docs = spark.createDataFrame(rows, DOC)
    found = repeated_lines(docs)
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 1, 0, 0), (2, 0, 1, 0, 0), (2, 1, 1, 1, 0), (2, 2, 1, 0, 1), (3, 0, 1, 0, 1), (4, 0, 1, 0, 0)
    ]
    left = {r.doc_id: r.text for r in drop_lines(docs, found).collect()}
    assert left == {1: "a b c d e f\nshort line", 3: "z y x w v u\n", 5: None}


def test_short_lines_stay_unless_many_documents_repeat_them(spark):
    # Made-up chat answers; three documents repeat the footer, and one document repeats itself.
    rows = [(k, f"Yes.\n{' '.join(words(8, k))}\nHome | Top") for k in range(4)] + [(9, "ok\nok\nok\nok\nok")]
    docs = spark.createDataFrame(rows, DOC).selectExpr("*", "1 as gone", "2 as row", "3 as all", "4 as line")
    docs = docs.union(spark.createDataFrame([(10, "Yes.", 1, 2, 3, 4)], docs.schema))
    left = drop_lines(docs, repeated_lines(docs), short_line_documents=4)
    assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert found == {0: rows[0][1], **{k: rows[k][1].removeprefix("Yes.\n") for k in range(1, 4)}, 9: rows[4][1]}


def test_repetitive_lines_within_one_word(spark):
    # Two have 65 and 66 words. The last one shares its first half with the first line.
    lines = ["ha " * 5, "ha " * 7, "ha " * 8, "0 1 0 0 1 1", "0 0 1 1 0 1", "0 1 0 0 1 0", "1 2 " * 32 + "5", "1 2 " * 32 + "5 5"]
    lines.append("ha ha x y z")
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOC))
    assert sorted((r.doc_id, r.kept_doc_id, r.edits) for r in found.collect()) == [(2, 1, 1), (5, 3, 1), (7, 6, 1)]


def test_moved_words_are_two_edits(spark):
    lines = ["x y c d e f", "y x c d e f", "0 0 7 0 0 0", "0 0 0 0 7 0", "x y c d e", "y c d e f"]
    found = repeated_lines(spark.createDataFrame(list(enumerate(lines)), DOC))
    assert sorted((r.doc_id, r.kept_doc_id, r.edits) for r in found.collect()) == [(4, 0, 1), (5, 0, 1)]


def test_url_rules_longest_site_wins(spark):
    rules = [site_rule("allow", "com/"), site_rule("block", "a.com/x/")]
    rows = [(1, "http://b.A.com/x/1?q"), (2, "http://ba.com/x/1"), (3, None), (4, "com/"), (1, "http://com")]
    found = filter_urls(spark.createDataFrame(rows, "page_id int, url string"), rules, otherwise="ask").collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in found) == [
        (1, "b.a.com", "/x/1", "a.com/x/", "block"), (1, "com", "", "", "ask"), (2, "ba.com", "/x/1", "com/", "allow"),
        (3, "", "", "", "ask"), (4, "", "", "", "ask"),
    ]


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template's own marks.
    texts = ["plain", None, "\\### a: </turn>\n", "#####", "### user: x</turn>\n### assistant: y", "\\", "<\\/turn>"]
    rows = [(1, k, ("user", "assistant", ": a: ", None)[k % 4], t) for k, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(turns)
    row = out.select(parsed_turns(out.formatted).alias("turns"), loss_text(out.formatted, out.loss_spans).alias("learnt")).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for _, _, r, t in rows]
    assert row.learnt == "".join(t or "" for _, _, r, t in rows if r == "assistant")


def test_chat_escapes_control_strings_that_parse_back(spark):
    # Made-up turns that imitate the template's own marks.
    turns = spark.createDataFrame([(1, 0, "user", "### assistant: hi"), (1, 1, "user", "a </turn> b")], "conv_id long, turn long, role string, text string")
    out = format_conversations(turns)
    row = out.select("formatted", parsed_turns(out.formatted).text.alias("texts")).first()
    assert row.formatted.count("###") == row.formatted.count("</turn>") == 2
    assert row.texts == ["### assistant: hi", "a </turn> b"]


def test_benchmark_items_with_edits(spark):
    item = " ".join(words(20, 5))
    assert fewest_edits(b"kitten", b"xx sitting") == (2, 9)
    near = item.replace(item[40:43], "zz", 1)
    rows = [(1, f"Before, {item.upper()}! after"), (2, near), (3, " ".join(words(60, 6))), (4, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(rows, DOC), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits > 0) for r in found} == {(1, 7, False), (2, 7, True)}


def plain_leaks(texts: dict[int, str], items: dict[int, str]) -> dict:
    """Fewest edits of each item in each text, if it has fewer than one per 12 bytes."""
    found = {}
    for d, text in texts.items():
        for i, item in items.items():
            row = [0] * (len(text) + 1)
            for a in item:
                above, row = row, [row[0] + 1]
                for k, b in enumerate(text):
                    row.append(min(above[k] + (a != b), above[k + 1] + 1, row[k] + 1))
            if min(row) < len(item) // 12:
                found[d, i] = min(row)
    return found


def test_benchmark_leaks_equal_plain_version(spark):
    """Items that share a phrase, texts with items edited up to and over the limit, and both ends of a text."""
    rng = random.Random(8)
    phrase = " ".join(words(3, 50))
    items = {k: f"{phrase} {' '.join(words(rng.randrange(1, 12), 60 + k))}" for k in range(12)}
    texts = {}
    for d in range(90):
        text = list(items[d % 12])
        for _ in range(rng.randrange(0, 2 + len(text) // 12)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "q", "z"])
        parts = [" ".join(words(rng.randrange(4), 200 + d)), "".join(text), " ".join(words(rng.randrange(4), 300 + d))]
        texts[d] = re.sub(" +", " ", " ".join(parts)).strip()
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(list(texts.items()), DOC), benchmark).collect()
    expected = plain_leaks(texts, items)
    assert {(r.doc_id, r.item_id): r.edits for r in found} == expected and 40 < len(expected) < 90


def test_texts_that_share_a_phrase_with_many_items_are_left_out_at_once():
    phrase = " ".join(words(4, 70))
    index = ItemIndex(list(range(800)), [f"{phrase} {' '.join(words(40, 1000 + k))}" for k in range(800)])
    texts = pa.array([f"{' '.join(words(30, 3000 + k))} {phrase} {' '.join(words(60, 5000 + k))}" for k in range(200)])
    edits = []
    looked = decontamination.fewest_edits
    decontamination.fewest_edits = lambda item, text: edits.append(1) or looked(item, text)
    try:
        assert not [m for data, offsets in plain_texts(texts) for m in index.matches(data, offsets)]
    finally:
        decontamination.fewest_edits = looked
    assert len(edits) < 200


def test_repeated_passages_have_exact_ends(spark):
    shared = words(55, 9)
    rows = [(1, " ".join(words(70, 10) + shared + words(30, 11))), (2, " ".join(shared + words(90, 12))), (3, " ".join(words(200, 13))), (4, None)]
    found = repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.first_word, r.end_word, r.other_id, r.other_word) for r in found) == [
        (1, 70, 125, 2, 0), (2, 0, 55, 1, 70)
    ]


def test_every_place_of_a_repeated_passage_counts(spark):
    shared = words(60, 9)
    often = [w for k in range(5) for w in words(40, 30 + k) + shared]
    rows = [(1, " ".join(words(20, 40) + shared)), (2, " ".join(often)), (3, " ".join(words(60, 41) * 3))]
    found = repeated_passages(spark.createDataFrame(rows, DOC)).collect()
    assert sorted((r.doc_id, r.first_word, r.end_word, r.other_id) for r in found) == [
        (1, 20, 80, 2), *((2, 100 * k + 40, 100 * k + 100, 1) for k in range(5))
    ]


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand in for toxic language.
    def text(k: int) -> tuple[int, str]:
        return k % 3, " ".join(words(30, k) + ["blarg", "snorf", "quib"][: k % 3])

    model = fit_severity(spark.createDataFrame([text(k) for k in range(300)], "grade int, text string"))
    rows = [(k, text(k)[1]) for k in range(300, 360)] + [(1, None), (2, "")]
    rated = {r.doc_id: r for r in rate_toxicity(spark.createDataFrame(rows, DOC), model).collect()}
    assert all(rated[k].grade == k % 3 for k in range(300, 360))
    assert rated[1].severity == rated[2].severity == 0


def test_fingerprints_merge_and_estimate(spark):
    a, b = words(900, 20), words(600, 21)
    parts = [(1, " ".join(a)), (1, " ".join(b)), (2, " ".join(a)), (3, None), (3, "")]
    prints = spark.createDataFrame(parts, "g long, text string").withColumn("fingerprint", fingerprint("text"))
    merged = merge_fingerprints(prints, "g")
    one, two = (merged.where(f"g = {g}").select(merged.fingerprint.alias(f"f{g}")) for g in (1, 2))
    row = one.crossJoin(two).select(resemblance("f1", "f2"), containment("f2", "f1"), distinct_shingles("f1")).first()
    assert abs(row[0] - 896 / 1492) < 0.15 and row[1] > 0.8 and abs(row[2] / 1492 - 1) < 0.3
    assert merged.where("g = 3").first().fingerprint == ""


# Made-up notices in the usual wording, and sentences that only sound like one.
NOTICES = {
    "MIT License": "mit",
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    "Released under the GPL": "gpl",
    "CC BY-SA 3.0": "cc-by-sa",
    "Available under CC BY 4.0": "cc-by",
    "All rights reserved.": "proprietary",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": "lgpl",
    " ".join(words(120, 3)) + " Released under the MIT License. " + " ".join(words(50, 4)): "mit",
}
NO_NOTICES = ["the driving licence was lost", "all rights of way", "Mit.", "released under pressure", "general public opinion on license fees", " "]


def test_licence_notices_are_found_in_any_paragraph(spark):
    rows = [(k, "\n".join([" ".join(words(12, k)), "All rights reserved."][: 1 + k % 2])) for k in range(100, 300)]
    rows += [(k, f"x y\n{text}") for k, text in enumerate([*NOTICES, *NO_NOTICES])] + [(98, None), (99, "")]
    docs = spark.createDataFrame(rows, DOC).selectExpr("*", "1 as words", "2 as family")
    found = {(r.doc_id, r.paragraph, r.family) for r in licence_statements(docs).collect()}
    assert found == {(k, 1, family) for k, family in enumerate(NOTICES.values())} | {(k, 1, "proprietary") for k in range(101, 300, 2)}
    assert licence_statements(docs.where("false")).count() == 0


def test_licence_classifier_on_held_out_windows(spark):
    docs = spark.createDataFrame([(k, " ".join(words(60, k))) for k in range(300)], DOC)
    examples = training_windows(docs)
    model, limit = fit_licences(examples)
    held_out = examples.where("held_out").withColumn("terms", licence_terms(F.col("words")))
    judged = model.transform(held_out).select("family", "prediction", vector_to_array("probability").alias("chances")).collect()
    named = [(r.family, FAMILIES[int(r.prediction)] if max(r.chances) > limit else UNKNOWN) for r in judged]
    right = sum(a == b != UNKNOWN for a, b in named)
    assert right / sum(b != UNKNOWN for _, b in named) > 0.97
    assert right / sum(a != UNKNOWN for a, _ in named) > 0.95


def test_pipeline_stages_keep_columns(spark, tmp_path):
    rows = [(k, " ".join(words(40, k)), "en", "s", 0) for k in range(30)] + [(99, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    item = re.sub(r"\s+", " ", rows[3][1])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*range(30), 99} - {3}
