"""The corpus operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import plain
import pytest
import tiktoken
from pyspark.sql import functions as F

from orderlens.llm import ann, bpe, exact_dedup, line_dedup, mixing, pii, quotes, similarity_join, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, size long, kept string, id string"


def prose(rng, n):
    return " ".join(rng.choice(["Salt", "pepper", "oven", "dough", "été", "ÉTÉ", "rye", "42", "the", "of"]) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines and passages, and odd texts."""
    rng = random.Random(4)
    base = prose(rng, 300)
    words = base.split()
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (3, 150, 290)]
    passage, line = prose(rng, 60), "Shared  Line, with CAPITALS"
    texts = [None, "", "", " \t\n ", "One", "one", base, base, base.upper(), *near]
    texts += [f"{prose(rng, 30)}\n{line.lower() if i % 2 else line} \n{prose(rng, 5)}" for i in range(12)]
    texts += [f"{prose(rng, 8 + i)} {passage} {prose(rng, 9)}" for i in range(4)]
    texts += ["same " * 50, prose(rng, 9000), "x" * 30000, "É", "é", "a\n\n\nb", "K k K"]
    return [(i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with other columns whose names clash with what the operators return."""
    full = [(i, text, None if i % 5 == 0 else f"s{i % 3}", -1, "kept?", "x") for i, text in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def unnamed(spark):
    """A row that is repeated whole, and one without an id."""
    text = "Mix the flour with water and salt then knead it well for ten minutes"
    return spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")


def collected(df, *names):
    return sorted(tuple(row[name] for name in names) for row in df.collect())


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return bpe.parse_ranks(file.read())


def test_encoding_matches_the_merges(ranks):
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.BytePairEncoder(ranks)
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaab '\n\t 0123éß中😀thering.,;-=<>|", k=rng.randrange(60))) for _ in range(3000)]
    for text in [*texts, "a" * 3000, "ab" * 999, " " * 500 + "x", "<|endoftext|>", ""]:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encoded_texts_decode_to_themselves(spark, rows, docs, nothing, unnamed):
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    assert [(i, bytes(t).decode()) for i, t in collected(decoded, "doc_id", "decoded")] == [(i, t or "") for i, t in rows]
    both = bpe.encode_texts(docs, ranks, decode=True)
    assert collected(both, "doc_id", "token_ids", "decoded") == collected(decoded, "doc_id", "token_ids", "decoded")
    assert bpe.encode_texts(nothing, ranks).count() == 0
    assert bpe.encode_texts(unnamed, ranks).count() == 4


@pytest.mark.parametrize("id_bits", [64, 1])
def test_exact_duplicates(docs, rows, id_bits):
    """With identifiers of one bit nearly all chunks clash, and the digests decide."""
    found = exact_dedup.exact_duplicates(docs, chunk_bits=6, id_bits=id_bits)
    assert collected(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == plain.duplicates(rows)


def test_exact_duplicates_of_odd_rows(nothing, unnamed):
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    found = exact_dedup.exact_duplicates(unnamed).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in found) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (2, 2, 1, True),
    ]


@pytest.mark.parametrize("tile_grams", [similarity_join.TILE_GRAMS, 300])
def test_similar_documents(docs, rows, monkeypatch, tile_grams):
    monkeypatch.setattr(similarity_join, "TILE_GRAMS", tile_grams)
    found = similarity_join.similar_documents(docs, words=4, percent=85)
    assert collected(found, "doc_id", "n_grams", "component_id") == plain.near_components(rows, 4, 85)


def test_similar_pairs_span_all_links():
    rng = np.random.default_rng(2)
    pool = np.sort(rng.integers(0, 1 << 63, 400, np.uint64))
    sets = [np.sort(rng.choice(pool[: 60 + 10 * (i % 5)], 55, replace=False)) for i in range(60)]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 80 * (110 - both):
                group = [group[i] if g == group[j] else g for g in group]
    found = list(range(60))
    for i, j in similar_pairs_between_tiles(sets):
        found = [found[i] if g == found[j] else g for g in found]
    partition = lambda names: {frozenset(i for i, n in enumerate(names) if n == name) for name in names}
    assert partition(found) == partition(group)
    assert len(partition(group)) < 60


def similar_pairs_between_tiles(sets):
    left, right = sets[:30], sets[30:]
    yield from similarity_join.similar_pairs(left, None, 80)
    yield from ((30 + i, 30 + j) for i, j in similarity_join.similar_pairs(right, None, 80))
    yield from similarity_join.similar_pairs(left, right, 80)


def test_similar_documents_of_odd_rows(nothing, unnamed):
    assert similarity_join.similar_documents(nothing).count() == 0
    found = similarity_join.similar_documents(unnamed).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 2)]


@pytest.mark.parametrize("least_length", [1, 12])
def test_common_lines(docs, rows, least_length):
    found = line_dedup.drop_common_lines(docs, least_documents=3, least_length=least_length)
    assert collected(found, "doc_id", "n_lines", "n_dropped", "kept") == plain.common_lines(rows, 3, least_length)


def test_first_of_common_lines_can_stay(spark, nothing):
    df = spark.createDataFrame([(3, "a\nb"), (1, "x\nA \na"), (2, "a")], "doc_id long, text string")
    found = line_dedup.drop_common_lines(df, least_documents=3, keep_first=True)
    assert collected(found, "doc_id", "n_dropped", "kept") == [(1, 1, "x\nA "), (2, 1, ""), (3, 1, "b")]
    assert line_dedup.drop_common_lines(nothing).count() == 0


@pytest.mark.parametrize("length", [35, 5])
def test_repeated_passages(docs, rows, length):
    found = substring_dedup.remove_repeats(docs, length=length)
    expected = [(i, n, removed, plain.digest(kept)) for i, n, removed, kept in plain.repeated_windows(rows, length)]
    assert collected(found, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_passages_of_odd_rows(nothing, unnamed):
    assert substring_dedup.remove_repeats(nothing).count() == 0
    found = substring_dedup.remove_repeats(unnamed, length=5).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [(0, 14, 14), (1, 14, 14), (1, 14, 14), (2, 0, 0)]


def test_mix_meets_its_targets(docs, rows, nothing):
    found = mixing.mix_sources(docs, weights=(5, 2, 1)).collect()
    sizes, taken, sources = {}, {}, {r.doc_id: r.source for r in docs.collect()}
    for doc_id, text in rows:
        sizes[sources[doc_id]] = sizes.get(sources[doc_id], 0) + len(plain.words(text))
    targets = plain.targets(sizes)
    assert len(found) == len(rows)
    for row in found:
        assert row["size"] == len(plain.words(dict(rows)[row.doc_id]))
        assert (row.source_size, row.target) == (sizes[row.source], pytest.approx(targets[row.source]))
        taken[row.source] = taken.get(row.source, 0) + row["size"] * row.copies
        assert row.copies <= 3
    largest = max(len(plain.words(text)) for _, text in rows)
    assert all(abs(taken[s] - targets[s]) <= largest / 2 + 1 for s in targets)
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs.repartition(5)).collect(), key=str)
    assert mixing.mix_sources(nothing).count() == 0


def test_mix_of_rows_without_ids_repeats(spark):
    rows = [(None if i % 3 else 1, "word " * (i % 17) + str(i), "s") for i in range(200)] + [(7, "x " * 900, "t")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    runs = [sorted(map(str, mixing.mix_sources(df.repartition(n), weights=(1, 9)).collect())) for n in (2, 7)]
    assert runs[0] == runs[1]


PRIVATE = [  # numbers and addresses invented for this test
    "mail a.b@x-y.example.com, or z@q.org.c_d@e.fr now",
    "hosts 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8, 007.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 79927398713",
    "call +1 (544) 555-8128 or +44 20 7946 0958; not +12",
    "é " * 40 + "+49 30 1234567 " + "1.1.1.1 " * 300,
    "9" * 20000 + " " + "a." * 9000 + "@",
    "write to jane (at) mail.example.org",
]


def test_personal_data(spark, docs, nothing):
    texts = PRIVATE + [f"note {i}: person{i}@mail.example.com, {i}.2.3.4 or 999.{i}.1.1" for i in range(60)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", *texts])], "doc_id long, text string")
    found = pii.find_personal_data(df).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        strict = [(s.kind, s.start, s.stop) for s in row.spans if s.strict]
        assert strict == plain.personal_data(([None, "", *texts])[row.doc_id])
    assert pii.find_personal_data(nothing).count() == 0
    assert pii.find_personal_data(docs).count() == docs.count()


def test_trees_learn_from_every_strict_span(spark):
    n = 21_000
    number = F.concat(F.lit("+49 30 "), F.lpad(F.col("id").cast("string"), 8, "0"))  # made up for the test
    spans = spark.range(n).select(F.lit("phone").alias("kind"), number.alias("hit"), F.lit("").alias("before"), F.lit("").alias("after"), F.lit(True).alias("strict"))
    learnt = pii.weighted_lessons(spans)
    one = pii.lessons(spans.limit(1).withColumn("draw", F.lit(1))).count()
    assert learnt.agg(F.sum("weight")).first()[0] == one * n
    assert learnt.count() < n


LOOSE_SPANS = {  # all invented: what stands in braces is personal, the other numbers and addresses are not
    "Reach me at {030 1234 5678}.": 1,
    "Our office, {(030) 555-7812}, opens at nine": 1,
    "call {555 123 4567} after six": 1,
    "write to {jane.roe (at) mail.example.org} soon": 1,
    "{max[at]example.com} will know": 1,
    "the part no. 030 1234 5678 fits": 0,
    "order 555 123 4567 was sent": 0,
    "ISBN 978 316 1484": 0,
    "it weighs 1234 5678 kg": 0,
    "on 2021-03-04 and 04.03.2021": 0,
    "a total of 4512 8890 in all": 0,
}


@pytest.fixture(scope="module")
def found_loosely(spark):
    """Hidden addresses and local numbers among 40 strict ones, and again among 400."""
    results = []
    for n in (40, 400):
        taught = [f"{word} +1 ({200 + i}) 555-{1000 + i} or a{i}@example.com" for i in range(n) for word in [("so", "dough", "rye", "oven")[i % 4]]]
        texts = [text.translate({123: None, 125: None}) for text in LOOSE_SPANS] + taught
        rows = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        added = {row.doc_id: [texts[row.doc_id][s.start : s.stop] for s in row.spans if not s.strict] for row in rows}
        results.append([added[i] for i in range(len(LOOSE_SPANS))])
    return results


def test_trees_find_hidden_addresses_and_local_numbers(found_loosely):
    expected = [[text[text.index("{") + 1 : text.index("}")]] if "{" in text else [] for text in LOOSE_SPANS]
    for found in found_loosely:
        hits = sum(bool(spans) and spans == wanted for spans, wanted in zip(found, expected))
        assert hits >= 0.8 * sum(LOOSE_SPANS.values()), found
        assert hits >= 0.8 * sum(map(len, found)), found


def test_more_phone_numbers_make_none_harder_to_find(found_loosely):
    few, many = found_loosely
    assert all(spans == more for spans, more in zip(few, many) if spans)


def test_neighbours_are_exact_when_all_are_candidates(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=7).tolist()) for i in range(80)]
    vectors += [(80, vectors[0][1]), (81, vectors[0][1]), (82, None), (83, [0.0] * 7), (84, [float("nan")] * 7), (85, [None] * 7)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(df, df.where("vec_id % 20 = 0 or vec_id > 80"), k=5)
    expected = plain.neighbours(vectors, [0, 20, 40, 60, 80, 81, 82, 83, 84, 85])
    assert collected(found, "query_id", "rank", "vec_id") == [row[:3] for row in expected]
    assert [row[3] for row in collected(found, "query_id", "rank", "vec_id", "score")] == pytest.approx([row[3] for row in expected])
    assert ann.nearest_neighbours(df.limit(0), df).count() == 0


def test_neighbours_found_among_few_candidates(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + 0.3 * rng.normal(size=16)).tolist()) for i in range(4000)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    found = ann.nearest_neighbours(df, df.where("vec_id % 100 = 0"), k=5, share=0, candidates=400)
    expected = {(q, i) for q, _, i, _ in plain.neighbours(vectors, range(0, 4000, 100))}
    assert len(expected & set(collected(found, "query_id", "vec_id"))) >= 0.9 * len(expected)


def test_recall_without_clusters(spark):
    """The default search compares a part of these vectors only."""
    rng = np.random.default_rng(9)
    vectors = [(i, vector.tolist()) for i, vector in enumerate(rng.normal(size=(7000, 24)))]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    found = ann.nearest_neighbours(df, df.where("vec_id % 200 = 0"), k=5)
    expected = {(q, i) for q, _, i, _ in plain.neighbours(vectors, range(0, 7000, 200))}
    assert len(expected & set(collected(found, "query_id", "vec_id"))) >= 0.9 * len(expected)


def test_toxicity_on_held_out_documents(spark, nothing):
    """Insults are made-up words; one sentence in a long text is enough."""
    rng = random.Random(6)
    insults = ["blorgish", "snarfy", "grubbled"]
    rows = []
    for i in range(400):
        sentences = [prose(rng, 8) + "." for _ in range(rng.randrange(1, 12))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences)), f"You are {rng.choice(insults)} and {rng.choice(insults)}!")
        rows.append((i, " ".join(sentences), int(i % 4 == 0)))
    rows += [(400, None, None), (401, "", None), (402, "Such blorgishness, such snarfydom.", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df, df.where("doc_id % 3 > 0"))
    scores = {r.doc_id: r for r in toxicity.score_toxicity(df, model).collect()}
    assert len(scores) == 403
    right = [(scores[i].score >= 0.3) == bool(label) for i, _, label in rows[:400] if i % 3 == 0]
    assert np.mean(right) > 0.97
    assert "You are" in scores[0].worst_sentence
    assert scores[402].score >= 0.3 > scores[401].score
    column = df.select("doc_id", toxicity.toxicity_column(model, F.col("text")).alias("score"))
    assert collected(column, "doc_id", "score") == sorted((i, r.score) for i, r in scores.items())
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, df)).count() == 0


def test_quotations_become_conversations(spark, nothing):
    """The chat turns are made up for this test."""
    messages = [
        (1, "Is the oven on?\nIt smells."),
        (2, "> Is the oven  ON?\n> It smells.\nYes, since noon."),
        (3, "> > Is the oven on?\n> > It smells.\n> Yes, since noon.\nThanks"),
        (4, ">> Is the oven on?\n>> It smells.\n> This line was never said\nHm"),
        (5, "Unrelated"),
        (6, None),
        (None, "> Unrelated\nNo id"),
    ]
    df = spark.createDataFrame(messages, "message_id long, text string").withColumn("depth", F.lit("x"))
    found = {r.message_id: (r.thread_id, r.depth, r.parent_id, r.body) for r in quotes.link_quotations(df).collect()}
    assert found == {
        1: (1, 0, None, "Is the oven on?\nIt smells."),
        2: (1, 1, 1, "Yes, since noon."),
        3: (1, 2, 2, "Thanks"),
        4: (1, 1, 1, "Hm"),
        5: (5, 0, None, "Unrelated"),
        6: (6, 0, None, ""),
        None: (None, 0, None, "No id"),
    }
    assert quotes.link_quotations(nothing.withColumnRenamed("doc_id", "message_id")).count() == 0


def parents(spark, messages):
    df = spark.createDataFrame(messages, "message_id long, text string")
    return {r.message_id: r.parent_id for r in quotes.link_quotations(df).collect()}


def test_repeated_messages_keep_their_own_replies(spark):
    """The chat turns are made up for this test."""
    assert parents(spark, [
        (1, "Is the oven on?"),
        (2, "Shall we order rye?"),
        (3, "> Is the oven on?\nYes"),
        (4, "> Shall we order rye?\nYes"),
        (5, "> > Is the oven on?\n> Yes\nGood"),
        (6, "> > Shall we order rye?\n> Yes\nFine"),
        (7, "Is the oven on?"),
        (8, "> Is the oven on?\nNo"),
        (9, "> > > Is the oven on?\n> > Yes\n> Good\nBye"),
    ]) == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: None, 8: 7, 9: 5}


def test_quoted_parts_name_their_message(spark):
    """The chat turns are made up for this test."""
    assert parents(spark, [
        (1, "The oven is on since noon.\nIt smells.\n\nShall we order rye?\n\nBye"),
        (2, "The dough is ready.\n\nBye"),
        (3, "> Shall we order rye?\nYes"),
        (4, "> The oven is on since noon.\n> It smells.\nOpen a window\n\n> Shall we order rye?\nNo"),
        (5, "> It  smells.\n>\n> Shall we order RYE?\n>\n> Bye\nMaybe"),
        (6, "> The oven is on since noon.\nStill?"),
        (7, "> Open a window\n>\n> No\nDone"),
        (8, "> The dough is ready.\n> \n> Bye\nGreat"),
        (9, "> This was never said\nHm"),
    ]) == {1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 1, 7: 4, 8: 2, 9: None}
