"""Corpus operators on documents against brute force and round trips; all texts are made up for the tests."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from paddock.llm import mixing, packing, records, sections, simhash, splitters, toxicity
from paddock.llm.components import smallest_reachable
from paddock.llm.tokens import WordEncoder, tokenizer_json
from paddock.session import work_path

SCHEMA = "doc_id long, text string, shard string, rank int"
ODD = ["", None, " ", "a", "a", "Zoë  said:\n\n\t'no'", "x\xa0y\x1cz", "漢字 😀 don't", "one two three four five\nsix, seven.", "long " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json()


def table(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "s", i) for i, t in enumerate(texts)], SCHEMA)


def ids(words, text):
    return words.tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_word_encoder_equals_whole_text_encoding(tokenizer):
    draw = random.Random(3)
    parts = ["a", "Ünï", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x1c", "漢字", "12", "'s", "!?", "<|endoftext|>", "don't", "\r\n", "x,"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(1500)]
    values, spans = WordEncoder(tokenizer, capacity=50), WordEncoder(tokenizer, spans=True)
    for text, own, placed in zip(texts, values.encode(texts), spans.encode(texts), strict=True):
        whole = values.tokenizer.encode(text, add_special_tokens=False)
        assert np.frombuffer(own, "<i4").tolist() == whole.ids
        assert [tuple(s) for s in np.frombuffer(placed, "<i4").reshape(-1, 2).tolist()] == whole.offsets


def test_packing_covers_every_id_once_without_padding(spark, tokenizer):
    words = WordEncoder(tokenizer)
    rows = packing.pack_documents(table(spark, ODD), tokenizer, window=64).collect()
    for i, text in enumerate(ODD):
        own, at = np.array(ids(words, text), dtype="<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(own)
            assert r.ids_crc32 == zlib.crc32(own[at:at + r.length].tobytes())
            at += r.length
        assert at == len(own)
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        size = sum(n for _, n in pieces)
        assert size <= 64 and size & (size - 1) == 0
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
    assert packing.pack_documents(table(spark, []), tokenizer).count() == 0


def test_documents_are_packed_by_context_size():
    draw = random.Random(5)
    lengths = [draw.choice([5, 60, 200, 300, 500, 700, 1000, 5000]) for _ in range(400)]
    for last in (False, True):
        sequences, left = packing.fill_windows(lengths, 1024, last)
        sizes = [sum(p[2] for p in s) for s in sequences]
        assert all(size & (size - 1) == 0 and size <= 1024 for size in sizes) and sum(size < 256 for size in sizes) <= (8 if last else 0)
        assert sum(p[2] for p in left) < 1024 and (not last or not left)
        pieces = sorted(p for s in [*sequences, left] for p in s)
        for doc, n in enumerate(lengths):
            own = [(at, size) for d, at, size in pieces if d == doc]
            assert [at for at, _ in own] == [sum(size for _, size in own[:k]) for k in range(len(own))] and sum(size for _, size in own) == n
    # Remainders of a size don't end up in longer windows once these are closed.
    assert [sum(p[2] for p in s) for s in packing.fill_windows([900, 124, *[400, 112] * 3, *[200, 56] * 4], 1024)[0]] == [1024, *[512] * 3, *[256] * 4]
    steps, n = packing.deal_steps([[(0, 0, 1024)]] * 16 + [[(0, 0, 256)]] * 40, 1024)
    assert n == 4 and sorted(steps) == [0] * 8 + [1] * 8 + [2] * 20 + [3] * 20


def test_step_groups_are_even():
    groups = packing.step_groups([[(0, 0, n)] for n in range(1, 17)], 4)
    work = [sum((i + 1) ** 2 for i, g in enumerate(groups) if g == k) for k in range(4)]
    assert sorted(map(groups.count, range(4))) == [4] * 4 and max(work) < 1.2 * min(work)


def test_records_round_trip(spark, tokenizer):
    folder, words = work_path(spark, "records"), WordEncoder(tokenizer)
    records.write_records(table(spark, ODD), folder, tokenizer, file_bytes=4000)
    index = records.write_index(spark, folder)
    at = 0
    for r in records.document_offsets(index).orderBy("doc_id").collect():
        own = np.array(ids(words, ODD[r.doc_id]), dtype="<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(own), zlib.crc32(own.tobytes()))
        at += len(own)
    assert {r.doc_id: r.ids for r in records.read_shuffled(spark, folder, 5).collect()} == {i: ids(words, t) for i, t in enumerate(ODD)}


def test_files_follow_their_numbers(spark, tokenizer):
    files = [f"file:/x/part-{k}-a-c000.txt" for k in (99998, 99999, 100000, 100001)]
    index = spark.createDataFrame([(f, 0, 0, 9, k, 0, 10 + k, 0) for k, f in enumerate(files)], records.INDEX_SCHEMA)
    assert {r.doc_id: r.start for r in records.document_offsets(index).collect()} == {0: 0, 1: 10, 2: 21, 3: 33}
    folder = work_path(spark, "records")
    records.write_records(table(spark, []), folder, tokenizer)
    assert records.document_offsets(records.write_index(spark, folder)).count() == 0
    with pytest.raises(Exception, match="more than 1 bytes"):
        records.write_records(table(spark, ["a"]), work_path(spark, "records"), tokenizer, width=1)


def test_damaged_record_is_an_error():
    good = records.frame(None, np.arange(5, dtype="<u4").tobytes(), 2) + b"\n"
    assert [r[2] for r in records.records(good, 2)] == [None]
    for at in (3, 9, 15, len(good) - 3):
        bad = bytearray(good)
        bad[at] ^= 1
        with pytest.raises((ValueError, OverflowError)):
            list(records.records(bytes(bad), 2))


def test_section_tokens_add_up(spark, tokenizer):
    words = WordEncoder(tokenizer)
    rows = sections.section_tokens(table(spark, ODD), tokenizer).collect()
    for i, text in enumerate(ODD):
        own = sorted((r.start, r.end, r.n_tokens) for r in rows if r.doc_id == i)
        assert sum(n for *_, n in own) == len(ids(words, text)) - 1
        assert own[-1][1] == len(text or "")


def test_crossing_token_goes_to_the_larger_share():
    spans = np.array([[0, 2], [2, 7], [7, 9], [9, 11]])
    counts, crossing = sections.allocate(spans, np.array([0, 4, 10]), 12)
    assert counts.tolist() == [1, 3, 0] and crossing.tolist() == [0, 2, 0]


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choice("abcdefghij") for _ in range(60)) for _ in range(25)]
    texts = ODD + base + [t[:-1] + "Q" for t in base] + base[:5]
    rows = sorted(simhash.near_duplicates(table(spark, texts)).collect())
    marks = [simhash.fingerprint(t) for t in texts]
    assert [r.fingerprint for r in rows] == [f"{m:016x}" for m in marks]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 4:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert [r.component_id for r in rows] == group
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 3)
    monkeypatch.setattr(simhash, "SAMPLED", 1)
    marks = spark.createDataFrame([(1 << k, k) for k in range(20)], "mark long, doc long")
    tiles = simhash._shards(marks, 4).collect()
    together = {}
    for r in tiles:
        together.setdefault(r.shard, set()).add(r.doc)
    met = {p for docs in together.values() for p in combinations(sorted(docs), 2)}
    assert met == set(combinations(range(20), 2))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(5, 40)] + [(3, 3), (50, 60)], "a long, b long")
    assert {r.a: r.b for r in smallest_reachable(links).collect()} == {k: 5 for k in range(6, 41)} | {60: 50}


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(3000).selectExpr("id", "1 + id % 50 AS size", "IF(id % 3 = 0, 7, id * 7919 % 1000) AS key")
    placed = splitters.shard_evenly(rows, 8, "size", ["key", "id"]).collect()
    assert len(placed) == 3000
    sizes = [sum(r["size"] for r in placed if r.shard == k) for k in range(8)]
    assert max(sizes) - min(sizes) <= 100
    for k in range(8):
        own = sorted(r.slot for r in placed if r.shard == k)
        assert own == list(range(len(own)))
    assert splitters.shard_evenly(rows.limit(0), 8, "size", ["key", "id"]).count() == 0


def test_toxicity_finds_misspelled_terms_and_spares_quotation(spark):
    draw = random.Random(1)
    plain = [" ".join(draw.choice(["river", "stone", "cloud", "green", "walks", "under", "seven"]) for _ in range(40)) for _ in range(200)]
    toxic = [t + " you zorgling idiot and zorgled scum" for t in plain[:60]]
    docs = table(spark, toxic + plain[60:])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_model(docs, labels)
    scores = model.score(["what a pathetic zorgler, idiot", "what a pathetc stupdi idoit", "the river walks under stone", "", None, "they called him an \"idiot\" in the old play " + plain[70]])
    assert scores[0] > 0.7 and scores[1] > scores[5] and max(scores[2:5]) < 0.3
    assert toxicity.keep_clean(docs, model).count() == 140


HARMLESS = ["A path.", "We took a hill walk.", "It was a worthwhile book.", "Clownfish live in the reef.", "He lifts dumbbells.", "Beef jerky keeps for weeks.",
            "Trash collection is on Monday.", "Put it in the garbage can.", "The fifth crown was closer.", "That idiom has a lower case.", "Rubbish collection is late."]
ABUSE = ["I said you are a worthless idiot and everyone said you are pathetic scum.", "You stupid morons.", "what a pathetc stup1d idoit"]
QUOTED = ["They called him an idiot in the old play.", "The word idiot comes from Greek.", "The sign said \"no stupid questions\" in red."]


def test_toxicity_tells_abuse_from_ordinary_words_and_quotation(spark):
    """Made-up texts; insults are learned from labelled ones, each term in several of them."""
    draw = random.Random(1)
    insults = ["trash", "pathetic", "idiot", "worthless", "disgusting", "stupid", "clown", "scum", "loser", "moron"]
    texts = [" ".join(draw.choice(["river", "stone", "cloud", "green", "walks", "under", "seven"]) for _ in range(40)) for _ in range(300)]
    texts[:100] = [f"{t} {' and '.join(draw.sample(insults, 3))}" for t in texts[:100]]
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(300)], "doc_id long, toxic int")
    model = toxicity.fit_model(table(spark, texts), labels)
    scores = {t: round(float(s), 2) for t, s in zip(HARMLESS + ABUSE + QUOTED, model.score(HARMLESS + ABUSE + QUOTED), strict=True)}
    assert [t for t in HARMLESS + QUOTED if scores[t] >= 0.7] == []
    assert [t for t in ABUSE if scores[t] < 0.7] == []
    assert toxicity.score_documents(table(spark, []), model).count() == 0
    long = toxicity.score_documents(table(spark, ["calm words " * 100_000, "calm", "calm"]), model).collect()
    assert len(long) == 3 and {r.predicted for r in long} == {0}


def test_mixing_meets_its_targets(spark):
    texts = ["calm words in a row. " * (1 + i % 5) for i in range(300)] + ["### !!! $$$ " * (1 + i % 7) for i in range(300)] + [None, ""]
    labels = spark.createDataFrame([(i, "calm" if i < 300 else "noise") for i in range(0, 600, 2)], "doc_id long, domain string")
    rows = mixing.mix(table(spark, texts), labels, {"calm": 0.8, "noise": 0.2}).collect()
    sums = np.sum([np.array(r.posterior) * r.tokens * r.rate for r in rows], axis=0)
    assert len(rows) == 602 and min(r.rate for r in rows) >= 0
    assert np.allclose(sums / sums.sum(), [0.8, 0.2], atol=0.002)
    kept = mixing.mix(table(spark, texts), labels, {"calm": 0.9, "noise": 0.1}, whole="calm", most=1.0).collect()
    assert all(r.copies == 1 for r in kept if r.doc_id < 300) and max(r.copies for r in kept) == 1


def test_mixing_counts_tokens_not_words(spark, tokenizer):
    texts = ["calm words in a row. " * 5, "漢字漢字漢字漢字" * 20, "###!!!$$$" * 30, None]
    labels = spark.createDataFrame([(0, "calm"), (2, "noise")], "doc_id long, domain string")
    rows = mixing.mix(table(spark, texts), labels, {"calm": 0.5, "noise": 0.5}).collect()
    words = WordEncoder(tokenizer)
    assert {r.doc_id: r.tokens for r in rows} == {i: len(ids(words, t)) - 1 for i, t in enumerate(texts)}


def test_swapped_letters_are_found_at_every_position():
    lexicon = toxicity.Lexicon({"stupid": 4.0, "worthless": 4.0})
    for term in lexicon.spelled:
        for k in range(len(term) - 1):
            if term[k] != term[k + 1]:
                assert lexicon.weigh(term[:k] + term[k + 1] + term[k] + term[k + 2:]) == -4.0


def test_mixing_without_labels_takes_every_row_once(spark):
    none = spark.createDataFrame([], "doc_id long, domain string")
    rows = mixing.mix(table(spark, ["calm words", "calm words", None]), none, {"calm": 1.0}).collect()
    assert [(r.rate, r.copies) for r in rows] == [(1.0, 1)] * 3
    assert mixing.draw(table(spark, ["calm words", None]), none, {"calm": 1.0}, most=1.0).count() == 2


def test_mixing_an_empty_table_gives_no_rows(spark):
    labels = spark.createDataFrame([(0, "calm")], "doc_id long, domain string")
    some, none = (mixing.mix(table(spark, texts), labels, {"calm": 1.0}) for texts in (["calm words"], []))
    assert none.count() == 0 and none.dtypes == some.dtypes
