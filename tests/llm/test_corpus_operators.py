"""The corpus operators against brute force, exact round trips and held-out accuracy, on made-up texts."""

from __future__ import annotations

import json
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from farelake.llm import (
    decontamination,
    language_id,
    licenses,
    near_duplicates,
    packing,
    perplexity,
    quality_rules,
    queries,
    sharding,
    token_files,
    tool_calls,
    word_order,
)
from farelake.llm.components import components
from farelake.llm.encoding import Encoder, default_tokenizer
from farelake.llm.storage import stored
from farelake.llm.text import word_hashes
from farelake.session import scratch_folder

SCHEMA = "doc_id long, text string, lang string, n_words string, kept int"
SYLLABLES = {"xa": "ka lo mi ren tu sha vor en the".split(), "xb": "ök ül bra zen pf ich gro ße und".split()}


def _sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Invented prose with copies, edited copies, and odd rows: null, empty, blank, one word, very long, repeated."""
    rng = random.Random(5)
    texts = [(_sentence(rng, lang, rng.randint(25, 90)), lang) for lang in ("xa", "xb") for _ in range(60)]
    for text, lang in texts[:40]:
        words = text.split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append((" ".join(words).upper() if rng.random() < 0.3 else " ".join(words), lang))
    texts += [(None, "xa"), ("", None), (" \n\t", "xa"), ("word", None), ("word", "xa"), ("Word", "xb"), ("1 2 3 !", None)]
    texts.append((_sentence(rng, "xa", 30_000), "xa"))
    texts += [("under the MIT License. " + texts[0][0], "xa"), ("x, CC-BY NC / cc by nc\nApache License, version 2", None)]
    return [(number * 3, text, lang, "own", 1) for number, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """Extra columns carry names that the operators use themselves."""
    return stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-documents")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_remembered_words_encode_like_whole_texts():
    encoder, rng = Encoder(default_tokenizer()), random.Random(1)
    letters = "aAéÉİıßſΣσς'.,! \n\t́ \x1c1½漢<|>ÅåǅʼŉK"
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randint(1, 12)))
        assert encoder.encode(text) == encoder._direct(text), repr(text)
    assert encoder.encode("a <|endoftext|>.") == encoder._direct("a <|endoftext|>.")


def test_token_files_round_trip(spark, documents, rows, empty):
    path = scratch_folder(spark, "test-tokens")
    token_files.write_tokens(documents, path, default_tokenizer(), 1)
    tokens = token_files.read_tokens(spark, path)
    found = {r["doc_id"]: r for r in tokens.collect()}
    sums = {r["doc_id"]: r["ids_crc32"] for r in token_files.with_checksums(tokens).collect()}
    encoder, start = Encoder(default_tokenizer()), 0
    for doc_id, text, *_ in rows:
        data = encoder._direct(text or "") + b"\1\0\0\0"
        row = found[doc_id]
        assert (row["start"], row["n_tokens"], sums[doc_id]) == (start, len(data) // 4, zlib.crc32(data))
        assert np.array(row["ids"], "<u4").tobytes() == data
        start += len(data) // 4
    nothing = scratch_folder(spark, "test-no-tokens")
    token_files.write_tokens(empty, nothing, default_tokenizer(), 1)
    assert token_files.read_tokens(spark, nothing).isEmpty()


def test_packing_places_every_piece_once(documents, rows, empty):
    found = packing.packed(stored(packing.pieces(documents, default_tokenizer(), 256, 1), "test-pieces"), 256).collect()
    sequences, lengths = defaultdict(list), Counter()
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        lengths[row["doc_id"]] += row["length"]
    encoder = Encoder(default_tokenizer())
    assert lengths == {doc_id: len(encoder.encode(text)) // 4 + 1 for doc_id, text, *_ in rows}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    # no two pieces of over half the capacity fit together
    fewest = max(sum(lengths.values()) / 256, sum(row["length"] > 128 for row in found))
    assert len(sequences) <= 1.02 * fewest + 1
    assert packing.packed(stored(packing.pieces(empty, default_tokenizer(), 256, 1), "test-pieces"), 256).isEmpty()


@pytest.mark.parametrize("counts", [{1: 5}, {7: 3, 3: 4}, {10: 2}, {6: 9}, {5: 3, 4: 1, 2: 2, 1: 1}])
def test_plans_use_all_pieces_within_capacity(counts):
    used = Counter()
    for lengths, times in packing.plan(counts, 10):
        assert sum(lengths) <= 10
        for length in lengths:
            used[length] += times
    assert used == counts


def test_shards_move_rows_only_into_the_new_region(documents, rows, empty):
    tree = sharding.even_tree(8)
    found = sharding.sharded(documents, tree, [*tree, [[1.0]]]).collect()
    assert len(found) == len(rows)
    slots = defaultdict(set)
    for row in found:
        slots[row["shard"]].add(row["slot"])
        assert row["grown_shard"] in (row["shard"], 8)
    assert all(places == set(range(len(places))) for places in slots.values())
    assert sharding.sharded(empty, tree, tree).isEmpty()


def test_shards_follow_their_weights(spark):
    share = spark.range(20_000).select(sharding.shard_of(F.col("id"), [[[1.0, 3.0]], [[4.0], [0.0]]]).alias("s")).groupBy("s").count()
    counts = {row["s"]: row["count"] / 20_000 for row in share.collect()}
    assert counts == pytest.approx({0: 0.125, 1: 0.375, 2: 0.5}, abs=0.02)


def test_near_duplicates_equal_brute_force(documents, rows, empty):
    sets, parent = {}, {}
    for doc_id, text, *_ in rows:
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[at : at + 2]) for at in range(max(len(words) - 1, 1))} if words else set()
        parent[doc_id] = doc_id

    def root(node):
        return node if parent[node] == node else root(parent[node])

    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and 100 * len(one & other) >= 80 * len(one | other):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents, words=2).collect()}
    assert len(set(map(root, parent))) < len(rows) - 10
    for doc_id in parent:
        row = found[doc_id]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[doc_id]), root(doc_id), root(doc_id) == doc_id)
    assert near_duplicates.near_duplicates(empty).isEmpty()


def test_components_of_chains_and_cycles(spark):
    links = [(n, n + 1) for n in range(40)] + [(50, 60), (60, 70), (70, 50), (80, 80)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(1, 41)} | {60: 50, 70: 50}


def test_edited_passages_are_found_within_their_budget():
    rng = random.Random(3)

    def fewest_edits(passage, text):
        row = [0] * (len(text) + 1)
        for i, letter in enumerate(passage, 1):
            following = [i]
            for j, other in enumerate(text, 1):
                following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (letter != other)))
            row = following
        return min(row)

    for _ in range(60):
        passage = decontamination.normal("".join(rng.choices("abcdefghijkl ", k=rng.randint(20, 120))))
        copy = list(passage)
        for _ in range(rng.randint(0, len(passage) // 10 + 2)):
            copy[rng.randrange(len(copy))] = rng.choice(["", "x", "yz"])
        text = decontamination.normal("".join(rng.choices("abcdefghijkl ", k=40)) + "".join(copy) + "mn")
        edits = fewest_edits(passage, text)
        found = [match[3] for match in decontamination.Passages([(1, passage)]).matches(text)]
        budget = min(len(passage) // 10, (len(passage) - decontamination.Q) // decontamination.Q)
        assert (min(found) == edits) if edits <= budget else not found


def test_leaks_and_clean_documents(spark, documents, rows, empty):
    passage = " ".join(rows[5][1].split()[3:20])
    benchmark = spark.createDataFrame([(7, passage.upper()), (8, None), (9, "tiny"), (None, "no item id here")], "item_id long, text string")
    expected = {doc_id for doc_id, text, *_ in rows if decontamination.normal(passage) in decontamination.normal(text)}
    found = decontamination.leaks(documents, benchmark).collect()
    assert expected <= {r["doc_id"] for r in found} and {r["item_id"] for r in found} == {7}
    dropped = documents.where(decontamination.contaminated(benchmark)).count()
    assert dropped == len({r["doc_id"] for r in found})
    assert decontamination.leaks(empty, benchmark).isEmpty() and decontamination.leaks(documents, benchmark.limit(0)).isEmpty()


def test_quality_counts_and_verdicts(spark, rows, empty):
    rng = random.Random(9)
    # made-up junk: every word followed by symbols
    junk = [(10_000 + n, " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in _sentence(rng, "xa", 60).split()), "xa", "own", 1) for n in range(60)]
    repeated = (20_000, "a b c d e f g h i\n\n" * 5 + "x # <y>", "xa", "own", 1)
    documents = spark.createDataFrame([*rows, *junk, repeated], SCHEMA)
    labels = spark.createDataFrame(
        [(r[0], 1, 0) for r in rows[:100]] + [(r[0], 0, None) for r in junk[:40]] + [(None, 1, 1), (5, None, None)],
        "doc_id long, quality int, toxic int",
    )
    found = {r["doc_id"]: r for r in quality_rules.judged(documents, quality_rules.train(documents, labels)).collect()}
    for doc_id, text, *_ in [*rows, *junk, repeated]:
        words, row = _words(text), found[doc_id]
        windows = Counter(tuple(words[at : at + 8]) for at in range(len(words) - 7))
        again = {at + k for at in range(len(words) - 7) if windows[tuple(words[at : at + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert row["base_failed"] == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert not any(found[r[0]]["kept"] for r in junk[40:])
    assert all(found[r[0]]["kept"] for r in rows[100:120])
    unlearned = quality_rules.train(empty, labels.limit(0))
    assert quality_rules.judged(empty, unlearned).isEmpty()


def test_languages_of_held_out_documents(documents, rows, empty):
    model = language_id.train(documents.where("doc_id % 2 = 0"))
    found = {r["doc_id"]: r for r in language_id.identified(documents, model).collect()}
    unseen = [r for r in rows if r[0] % 2 and r[2] and len(_words(r[1])) > 5]
    assert sum(found[r[0]]["lang_pred"] == r[2] for r in unseen) >= 0.95 * len(unseen)
    assert all(found[r[0]]["lang_pred"] == "und" for r in rows if not any(map(str.isalpha, r[1] or "")))
    assert language_id.identified(documents, language_id.train(empty)).where("lang_pred != 'und'").isEmpty()


@pytest.mark.parametrize("languages", [1, 2, 4, 5, 9, 40])
def test_codewords_differ(languages):
    assert len({tuple(row) for row in language_id.codewords(languages).tolist()}) == languages


def test_licence_phrases_and_rules(spark, documents, rows, empty):
    found = {r["doc_id"]: r for r in licenses.detected(documents).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted(
            (at, label)
            for phrase, label in licenses.PHRASES
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        )
        assert found[doc_id]["n_words"] == len(words)
        assert sorted((p["first"], p["label"]) for p in found[doc_id]["phrases"]) == places
    said = spark.createDataFrame([(1, "Licensed under the GNU General Public License, version 3. See the BSD licence.")], "doc_id long, text string")
    kept = {(d["label"], d["first"], d["last"]) for d in licenses.detected(said).first()["detections"]}
    assert kept == {("gpl-3", 0, 8), ("bsd", 9, 12)}
    assert licenses.detected(empty).isEmpty()


def test_model_is_a_distribution_and_rejects_noise(spark, documents, rows, empty):
    bits = perplexity.bits(stored(perplexity.counted(documents), "test-counts"))
    sums = (2.0 ** -bits.astype(np.float64)).reshape(-1, perplexity.CLASSES).sum(axis=1)
    assert np.allclose(sums, 1, atol=0.02)
    model = perplexity.train(documents.where("length(text) > 50").select("text", "lang"))
    noise = [(90_000 + n, "".join(random.Random(n).choices("QXZ#&9~", k=200)), "xa", "own", 1) for n in range(5)]
    judged = {r["doc_id"]: r for r in perplexity.judged(spark.createDataFrame([*rows, *noise], SCHEMA), model).collect()}
    assert not any(judged[r[0]]["kept"] for r in noise)
    plain = [r for r in rows if r[2] and r[1] and len(r[1]) > 50 and not r[1].isupper()]
    assert sum(judged[r[0]]["kept"] for r in plain) >= 0.97 * len(plain)
    assert all(r["perplexity"] is None and not r["kept"] for r in judged.values() if not dict((x[0], x[1]) for x in rows).get(r["doc_id"], "x"))
    assert perplexity.judged(empty, perplexity.train(empty.select("text", "lang"))).isEmpty()


def test_word_model_is_a_distribution(spark):
    texts = spark.createDataFrame([("a b c a b d",), ("a b c b b a",), ("d a b c",)], "text string")
    found = word_order.weights(stored(word_order.counted(texts), "test-word-counts")).collect()
    left, more = ({r["key"]: r["weight"] for r in found if (r["weight"] < 0) == below} for below in (True, False))

    def key(*words):
        return int(word_order.windows(np.array(words, np.uint64), len(words)).view(np.int64)[0])

    a, b, c, d, unknown = word_order.word_hashes(b"a b c d unknown")
    for first, second in [(a, b), (b, c), (c, b), (word_order.START, word_order.START), (unknown, a), (a, unknown)]:
        total = 0
        for last in (a, b, c, d, unknown, word_order.END):
            contexts = left[word_order.ANY] + left.get(key(first, second), 0) + left.get(key(second), 0)
            total += 2 ** (contexts + sum(more.get(key(*gram), 0) for gram in ((first, second, last), (second, last), (last,))))
        assert total == pytest.approx(1)


def test_tool_calls_link_in_dependency_order(spark):
    # made-up chat turns
    calls = [
        (1, 0, "a", "find", '{"q": "é", "n": 2}'),
        (1, 2, "b", "find", '{ "q": {"$result": "a"} }'),
        (1, 2, "c", "find", '{"q": {"$result": "b"}, "n": true}'),
        (1, 4, "d", "find", '{"q": {"$result": "e"}}'),
        (1, 4, "e", "find", '{"q": {"$result": "d"}}'),
        (2, 0, "a", "lost", "not json"),
        (2, 1, "a", "find", "{}"),
        (None, 1, "a", "find", "{}"),
        (3, 5, "z", "find", None),
    ]
    results = [(1, 1, "a", "ok"), (1, 3, "a", "again"), (1, 3, "b", None), (2, 9, "x", "alone"), (3, 4, "z", "before")]
    found = tool_calls.linked_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"find": {"q": ("string", True), "n": ("integer", False)}},
    )
    rows = {(r["conv_id"], r["call_id"]): r for r in found.collect()}
    assert [rows[1, c]["level"] for c in "abcde"] == [0, 1, 2, None, None]
    assert [rows[key]["status"] for key in ((1, "a"), (1, "c"), (2, "x"), (3, "z"))] == ["answered", "unanswered", "orphan", "early"]
    assert rows[1, "a"]["record"] == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"ok"}'
    assert rows[1, "a"]["n_results"] == 2 and rows[1, "c"]["problems"] == ["n is not of type integer"]
    assert rows[2, "a"]["problems"] == ["unknown tool"]


def test_odd_tool_arguments_have_a_defined_result(spark):
    """Made-up chat turns with half an emoji, numbers that are not JSON, and very deep nesting."""
    odd = {"half": r'{"q": "\ud83d", "\ud83d": 1}', "nan": '{"q": NaN}', "huge": '{"q": 1e999}', "deep": '{"q": ' + "[" * 200_000 + "]" * 200_000 + "}"}
    calls = [(1, turn, name, "find", text) for turn, (name, text) in enumerate(odd.items())]
    found = tool_calls.linked_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame([], "conv_id long, turn long, call_id string, content string"),
        {"find": {"q": ("string", True)}},
    )
    rows = {row["call_id"]: row for row in found.collect()}
    assert rows["half"]["record"] == r'{"arguments":{"q":"\ud83d","\ud83d":1},"id":"half","name":"find","result":null}'
    assert rows["half"]["problems"] == [r"unexpected \ud83d"]
    for name in ("nan", "huge", "deep"):
        assert rows[name]["problems"] == ["arguments are not a JSON object"]
        assert json.loads(rows[name]["record"])["arguments"] is None


@pytest.mark.parametrize("size", [(1 << 20) - 1, 1 << 20, (1 << 20) + 1, 3 << 20])
def test_a_word_of_any_length_counts_once(size):
    word = random.Random(size).randbytes(size).translate(bytes(33 + code % 90 for code in range(256)))
    other = word[:-1] + bytes([word[-1] ^ 1 | 64])
    for before, after in ((b"", b""), (b"a ", b" b"), (b"a b" + b" " * 5, b"\nc c")):
        found = word_hashes(before + word + after)
        assert len(found) == len((before + word + after).split())
        at = len(before.split())
        assert found[at] == word_hashes(word)[0] != word_hashes(other)[0]
        assert np.array_equal(np.delete(found, at), word_hashes(before + after))


def test_short_passages_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Q: 42"), (2, " "), (3, "abcdefgh ijkl")], "item_id long, text string")
    documents = spark.createDataFrame([(1, "so q:  42, q: 42"), (2, "q: 421 xq: 42"), (3, None)], "doc_id long, text string")
    found = decontamination.leaks(documents, benchmark)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, 8, 0), (1, 1, 10, 15, 0)]
    assert [row["doc_id"] for row in documents.where(decontamination.contaminated(benchmark)).collect()] == [1]
