"""Corpus operators against brute force on small made-up documents."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from quarry.llm import (decontamination, encoding, exact_duplicates, licenses, line_duplicates, mixing,
                        near_duplicates, personal_data, quality, token_counts, token_files)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def folded(text):
    return (text or "").encode().lower().decode()


def word_list(text):
    return WORD.findall(folded(text))


def prose(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta épée omega kappa sigma tau phi chi psi".split())
                    + rng.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, shared lines, nulls, empty texts and repeated rows; all invented."""
    rng = random.Random(3)
    base = prose(rng, 120)
    texts = [prose(rng, rng.randint(3, 200)) for _ in range(30)]
    texts += [base, base.upper(), base, base + " one", base.replace("alpha", "beta", 1), None, "", " \n\t ", "a b"]
    texts += [f"{prose(rng, 20)}\n  A line that many share \n{prose(rng, 9)}\nshort" for _ in range(4)]
    texts += [prose(rng, 6000), "Nul \0 and 日本 語。\r\n\r\n x  y <|endoftext|>"]
    found = [(i * 7 % 101, t, "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return found + [found[4], (None, "no id", None, "c", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def definition():
    return token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokens(definition, texts):
    from tokenizers import Tokenizer
    return [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]


def test_token_counts_and_their_cache(spark, docs, rows, definition, tmp_path):
    cache = str(tmp_path / "counts")
    want = sorted((str(i), len((t or "").encode()), len(k)) for (i, t, *_), k in zip(
        rows, tokens(definition, [r[1] or "" for r in rows])))
    for _ in range(2):
        got = token_counts.count_tokens(docs, definition, cache).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
        # The second run finds every text in the cache.
        assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})


def test_texts_are_cut_where_tokens_end(definition):
    # Made-up texts of pieces that meet in every way: letters, signs, marks, blanks and a special token.
    rng = random.Random(5)
    pieces = ["word", "a", "é", "ß", "ñ", "×", "÷", "ø\u0301", "Ж", "日", "\u0301", "7", "'", "'s", "'re", ",", ".", "!!", "###", "_", " ", "  ",
              "\n", "\t", "\u00a0", "<|endoftext|>", "endoftext", "|>", "<|"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(20_000)]
    ids, ends = encoding.Encoder(definition).encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == tokens(definition, texts)


def test_a_word_is_encoded_once_whatever_follows_it(definition):
    encoder = encoding.Encoder(definition)
    encoder.encode([f" gewöhnlich{mark} lunché{mark}" for mark in ("", ",", ".", "!!", "###", ")")])
    assert sorted(encoder.parts.to_pylist()) == sorted([" gewöhnlich", " lunché", ",", ".", "!!", "###", ")"])


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [65535], [7] * 5000, rng.integers(0, 65536, 9000), np.minimum(rng.zipf(1.2, 30000), 50000)):
        assert token_files.unpack(token_files.pack(np.array(ids, np.int64))).tolist() == list(ids)


def test_damage_is_found():
    data = bytearray(token_files.pack(np.arange(9000) % 700))
    data[-40] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack(bytes(data))


def test_token_files_keep_order_and_ids(spark, docs, rows, definition, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_tokens(docs, definition, path)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = collections.Counter()
    for (i, t, *_), ids in zip(rows, tokens(definition, [r[1] or "" for r in rows])):
        want[i, len(ids) + 1, zlib.crc32(np.array(ids + [0], "<u4").tobytes())] += 1
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)


@pytest.mark.parametrize("held", [exact_duplicates.HELD_BYTES, 2000])
def test_exact_duplicates(docs, rows, held):
    # A small limit makes the tries hand subtrees to further passes.
    groups = collections.defaultdict(list)
    for i, t, *_ in rows:
        groups[folded(t)].append(i)
    got = exact_duplicates.exact_duplicates(docs, held).collect()
    assert len(got) == len(rows)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_hash[r.text_sha256]
        keep = max((i for i in ids if i is not None), default=None)
        assert r.doc_id in ids and (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)


def test_line_duplicates_over_batches(spark, docs, rows, tmp_path):
    runs = line_duplicates.LineRuns(spark, str(tmp_path / "runs"), fanout=2)
    got = line_duplicates.drop_repeated_lines(docs, runs, batches=5).collect()
    key = lambda line: folded(line.strip(" \t\n\v\f\r"))
    first = {}
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                first[key(line)] = min(first.get(key(line), 1000), -1 if i is None else i)
    want = collections.Counter()
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if first.get(key(x), i) == (-1 if i is None else i) or key(x) not in first]
        want[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert collections.Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == want
    # A later batch meets the lines of all earlier ones.
    later = spark.createDataFrame([(500, "a LINE that many share\nand one that is new")], "doc_id long, text string")
    again = line_duplicates.drop_repeated_lines(
        later, line_duplicates.LineRuns(spark, str(tmp_path / "runs"), fanout=2), batches=1).first()
    assert again.text == "and one that is new" and again.n_dropped == 1


def test_benchmark_passages(spark, docs, rows):
    long, short = rows[2][1].split(), rows[3][1].split()
    items = [("i1", " ".join(long[:14]).upper()), ("i2", ", ".join(short[-12:-2])), ("i3", long[1] + "!" + long[2]),
             ("i4", "not to be found anywhere at all"), ("i5", None), (None, ""), ("i1", " ".join(short[:11]))]
    runs = collections.defaultdict(set)
    for i, t in items:
        w = word_list(t)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            runs[tuple(w[j:j + n])].add(i)
    got = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    want = collections.Counter()
    for i, t, *_ in rows:
        w, hit, found = word_list(t), set(), set()
        for n in {len(r) for r in runs}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in runs:
                    hit.update(range(j, j + n))
                    found |= runs[tuple(w[j:j + n])]
        want[i, len(w), len(hit), tuple(sorted(found))] += 1
    assert collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == want
    assert sum(k[2] > 0 for k in want) >= 2


def test_mix_meets_its_targets(docs, rows):
    mix = mixing.mix_sources(docs, mixing.cycled_weights(docs), shards=4, block_words=50).collect()
    assert len(mix) == len(rows)
    sizes, taken, targets = collections.Counter(), collections.Counter(), {}
    for r in mix:
        words = sum(c.words for c in r.copies)
        assert words <= 3 * r["size"] and all(0 <= c.shard < 4 for c in r.copies)
        sizes[r.source] += r["size"]
        taken[r.source] += words
        targets[r.source] = r.target
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), [1, 2, 3, 1]))
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(w for s, w in weights.items() if s not in capped)
        want = {s: 3 * sizes[s] if s in capped else left * w / free for s, w in weights.items()}
        over = {s for s in want if want[s] > 3 * sizes[s] + 1e-6}
        if not over:
            break
        capped |= over
    assert capped
    for s in sizes:
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1


def test_quotas_are_exact(spark):
    quotas = [("a", 41), ("b", 60), (None, 3), ("c", 0)]
    got = mixing.split_quotas(spark.createDataFrame(quotas, "source string, blocks long"), 8).collect()
    assert {r.source: r.ends[-1] for r in got} == dict(quotas)
    per_shard = np.sum([np.diff([0, *r.ends]) for r in got], axis=0)
    assert per_shard.sum() == 104 and per_shard.max() - per_shard.min() <= 1


def test_shards_get_the_words_of_their_blocks(spark):
    rng = random.Random(11)
    docs = spark.createDataFrame([(i, prose(rng, rng.randint(1, 30)), "ab"[i % 3 > 0]) for i in range(900)],
                                 "doc_id long, text string, source string")
    block, mix = 50, mixing.mix_sources(docs, mixing.cycled_weights(docs), shards=4, block_words=50).collect()
    targets = {r.source: r.target for r in mix}
    quotas = spark.createDataFrame([(s, -(-int(t) // block)) for s, t in targets.items()], "source string, blocks long")
    for source, ends in mixing.split_quotas(quotas, 4).collect():
        words = collections.Counter()
        for r in mix:
            if r.source == source:
                for c in r.copies:
                    words[c.shard] += c.words
        for shard, (begin, end) in enumerate(zip([0, *ends], ends)):
            # A document belongs to the block in which it begins.
            assert abs(words[shard] - (min(end * block, targets[source]) - begin * block)) <= 30


def test_mix_takes_the_same_documents_for_any_number_of_buckets(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 2]) for i in range(400)],
                                 "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    taken = []
    for rows_each in (1000, 200, 30):
        monkeypatch.setattr(mixing, "BUCKET_ROWS", rows_each)
        taken.append({(r.doc_id, tuple(r.copies)) for r in mixing.mix_sources(docs, weights, block_words=10).collect()})
    assert taken[0] == taken[1] == taken[2]
    assert 0 < sum(not copies for _, copies in taken[0]) < 200


def test_similar_documents(docs, rows):
    def runs(text):
        w = word_list(text)
        n = min(5, len(w))
        return frozenset(tuple(w[j:j + n]) for j in range(len(w) - n + 1)) if w else frozenset()
    sets = {s: min(-1 if i is None else i for i, t, *_ in rows if runs(t) == s) for s in {runs(r[1]) for r in rows}}
    near = {s: {o for o in sets if o != s and len(s & o) >= 0.8 * len(s | o)} for s in sets}

    def component(s):
        seen, todo = {s}, [s]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return min(sets[x] for x in seen)
    want = collections.Counter((i, component(runs(t)), len(near[runs(t)])) for i, t, *_ in rows)
    got = near_duplicates.similar_documents(docs).collect()
    assert collections.Counter((r.doc_id, -1 if r.class_id is None else r.class_id, r.n_links) for r in got) == want
    assert any(near.values())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 10)
    words = prose(random.Random(1), 150).split()
    near = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(45)]
    got = near_duplicates.similar_documents(spark.createDataFrame(near, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 44)}


def test_different_texts_stay_apart_under_null_or_repeated_ids(spark):
    rng = random.Random(8)
    texts = [prose(rng, 40) for _ in range(4)]
    near = spark.createDataFrame(list(zip([None, None, 7, 7, 9], texts + [texts[0] + "!"])), "doc_id long, text string")
    got = near_duplicates.similar_documents(near).collect()
    classes = collections.Counter(r.class_key for r in got)
    assert sorted(classes.values()) == [1, 1, 1, 2]
    assert {r.doc_id for r in got if classes[r.class_key] == 2} == {None, 9}
    kept = near_duplicates.keep_one_of_each(near).collect()
    assert collections.Counter(r.text for r in kept) == collections.Counter(texts)


def test_known_personal_data():
    # Made-up addresses and numbers.
    text = "a@b@c.d.e_f@g.h 1.2.3.4.5.6.7.8 999.1.1.1 x 4111 1111 1111 1111 x 4111111111111112 x +1 (555) 010-4567 x +12"
    spans = [(kind, text[a:b]) for kind, a, b in personal_data.known_spans(text)]
    assert spans == [("email", "b@c.d.e"), ("email", "_f@g.h"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-4567")]


def test_identifiers_written_in_groups_are_candidates():
    # Made-up numbers and keys.
    for value in ("555 010 4567", "(555) 010-4567", "01 23 45 67 89", "DE89 3704 0044 0532 0130 00", "AB12CD34EF56",
                  "GB00 BANK 0000 1111 2222 33", "555-0199-77", "abc123"):
        for text in (f"call me at {value} or not", f"1.2.3.4 call me at {value} 5.6.7.8", f"call me at {value}. 5 more"):
            found = list(personal_data.mentions(text, personal_data.known_spans(text)))
            assert [text[a:b] for _, _, a, b, seed in found if not seed] == [value]
    assert not list(personal_data.mentions("see page 12 or 3 of 45 and item 7b", []))
    # Words that run into a known address belong to it.
    text = "call me at 1.2.3.4.567890 or at x-555555/+1 555 010 4567 or 555 666 y77-1.2.3.4"
    found = personal_data.mentions(text, personal_data.known_spans(text))
    assert [text[a:b] for _, _, a, b, seed in found if not seed] == ["x-555555", "555 666"]


def test_contexts_reveal_unknown_identifiers(spark):
    # Made-up numbers: five known ones teach the context, one has no known form.
    texts = [f"please call me at +1 555 010 00{i}{i} today" for i in range(5)] + [
        "You can call me at 555-0199-77 or not", "the year was 20231231 then", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got[5] == [("learned", "555-0199-77")] and got[6] == [] and got[7] == []
    assert all(got[i][0][0] == "phone" for i in range(5))


def test_patterns_do_not_vouch_for_themselves(spark):
    def edges(pattern, seeds, unknown):
        return [(pattern, v, True) for v in seeds] + [(pattern, v, False) for v in unknown]
    # Half of what stands behind "order" and "build" is unknown, and the same for both.
    found = edges("order", "abcde", "12345") + edges("build", "fghij", "12345")
    # "call" is known by its seeds, "dial" by values of "call", "ring" by values of "dial".
    found += edges("call", [f"s{i}" for i in range(36)], ["u1", "u2", "u3", "u4"])
    found += edges("dial", [f"t{i}" for i in range(5)], ["u1", "u2", "u3", "w1"]) + edges("ring", [], ["u2", "u3", "w1"])
    found += edges("few", "xy", [])
    got = personal_data.trusted_patterns(spark.createDataFrame(found, "pattern string, value string, seed boolean"))
    assert {r.pattern: round(r.trust, 3) for r in got.collect()} == {"call": 0.9, "dial": 0.856, "ring": 0.885}


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES["mit"].replace("sublicense", "subleash")
    texts = ["Under the MIT-License, or the GNU General Public License; MIT license", prose(random.Random(2), 300)
             + notice + prose(random.Random(3), 90), "general public license", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert got[0].places == [2, 6, 10] and got[0].base_labels == got[0]["labels"] == ["gpl", "mit"]
    assert got[1].base_labels == [] and got[1]["labels"] == ["mit"] and 0.8 <= got[1].score < 1
    assert [got[i].score for i in (2, 3, 4)] == [0, 0, 0] and got[4].n_words == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    texts = [(i, prose(rng, 60) if i % 3 else prose(rng, 60).upper().replace(" ", "!! "), int(i % 3 > 0))
             for i in range(300)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i < 200], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    right = [(scores[i] >= 0.5) == (q == 1) for i, _, q in texts if i >= 200]
    assert sum(right) / len(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())
    unlabelled = quality.score_quality(docs, labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


def test_filters_keep_columns_and_clean_rows(spark, docs, rows):
    # Extra columns share names with columns that the operators use inside.
    extra = ["text_key", "owner", "key", "size", "words", "shard", "right_id", "draw"]
    wide = docs.selectExpr("*", *[f"'x' as {c}" for c in extra])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([("i", "nowhere to be found")], "item_id string, text string")
    for kept in (quality.keep_good(wide, labels), decontamination.drop_contaminated(wide, items)):
        assert kept.columns == wide.columns and kept.count() == len(rows)
    one = near_duplicates.keep_one_of_each(wide)
    classes = near_duplicates.similar_documents(wide).select("class_id").distinct().count()
    assert one.columns == wide.columns and one.count() == classes
    mixed = mixing.write_order(wide, mixing.mix_sources(wide, mixing.cycled_weights(wide)))
    assert mixed.columns == wide.columns and mixed.count() > 0


def test_empty_tables(spark, definition, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = str(tmp_path / "ids")
    token_files.write_tokens(none, definition, path)
    for found in (token_counts.count_tokens(none, definition, str(tmp_path / "counts")),
                  token_files.read_tokens(spark, path), exact_duplicates.exact_duplicates(none),
                  line_duplicates.drop_repeated_lines(none, line_duplicates.LineRuns(spark, str(tmp_path / "runs"))),
                  decontamination.find_benchmark_passages(none, items), licenses.scan_licenses(none),
                  mixing.mix_sources(none, mixing.cycled_weights(none)), near_duplicates.similar_documents(none),
                  personal_data.find_personal_data(none), quality.score_quality(none, labels)):
        assert found.count() == 0
