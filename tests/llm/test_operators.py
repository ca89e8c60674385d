"""Text-preparation operators on small made-up rows, against brute force and round trips."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linetally.llm import byte_network, decontamination, hash_tree, jaccard_join, mixture, paragraphs, quality_rules, shared_runs, token_records, url_rules, warc
from linetally.llm.components import components
from linetally.llm.encode import Encoder
from linetally.llm.words import mix, pieces, span_hashes, words
from linetally.sources.storage import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, size string, shard int"


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if i != 5 else None, "clash", 1) for i, t in texts], COLUMNS)


def prose(rnd, n, words=400):
    return " ".join(f"w{rnd.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, short, repeated, near-repeated and one very long text; a repeated and a null id."""
    rnd = random.Random(4)
    base = prose(rnd, 120, 5000)
    near = [" ".join(("edited" if k == j else w) for k, w in enumerate(base.split())) for j in (3, 50, 119)]
    texts = [None, "", " \n\t", "one", "one", "one two three", base, base, *near, prose(rnd, 60_000, 9000), "É\u3000x\x85 y"]
    return [*enumerate(texts), (6, base + " tail"), (None, base)]


def test_links_equal_brute_force(spark, odd_texts):
    rnd = random.Random(8)
    texts = dict(odd_texts[:-2])
    for i in range(100, 160):  # families of copies with a few words replaced
        words = texts[6].split() if i % 2 else prose(random.Random(i % 5), 40).split()
        for _ in range(rnd.randrange(5)):
            words[rnd.randrange(len(words))] = f"x{rnd.randrange(50)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in texts}
    for _ in range(len(root)):
        for a, b in itertools.combinations(sorted(texts), 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(table(spark, texts.items()), 4, 85).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in texts}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_shards_move_rows_only_where_weights_change(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)

    def place(tree):
        out = np.zeros(len(keys), np.int32)
        hash_tree._descend(tree, "", keys, np.arange(len(keys)), out)
        return out

    tree = hash_tree.even_tree(2, 3, 4)
    before, more = place(tree), place(hash_tree.grown(tree, 24))
    assert set(more[before != more]) == {24}
    first = tree.children[0].children[0]
    heavy = first._replace(children=(first.children[0]._replace(weight=3), *first.children[1:]))
    region = tree.children[0]._replace(children=(heavy, *tree.children[0].children[1:]))
    after = place(tree._replace(children=(region, tree.children[1])))
    moved = before != after
    assert moved.any() and set(before[moved]) <= {1, 2, 3} and set(after[moved]) == {0}


def test_slots_are_gapless(spark, odd_texts):
    rows = table(spark, odd_texts).select("doc_id").withColumn("part", F.lit(1))
    got = hash_tree.numbered(rows, "part", "doc_id").collect()
    assert sorted(r.slot for r in got) == list(range(len(odd_texts)))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_parts_encode_like_whole_texts(tokenizer):
    rnd = random.Random(1)
    parts = [*" \n\t'.,!a1éñЖ中\u3000\xa0\x1c\x85½²\u0301_-sS×", "'s", "'ll", "<|endoftext|>", "  "]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(13))) for _ in range(5000)] + [None, ""]
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for row, ids in encoder.encode(pa.array(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(texts[row] or "", add_special_tokens=False).ids


def test_parts_with_one_hash_are_told_apart(tokenizer, monkeypatch):
    """Also where every hash collides, within a text and from one text to the next."""
    texts = ["one two", "two one", "a few more words, 123", "", "one two"]
    with open(tokenizer, encoding="utf-8") as file:
        encoder = Encoder(file.read())
    for bits in (0, 1, 3):
        monkeypatch.setattr("linetally.llm.encode.span_hashes", lambda *span, bits=bits: span_hashes(*span) & np.uint64((1 << bits) - 1))
        for column in ([t] for t in texts):
            assert [ids.tolist() for _, ids in encoder.encode(pa.array(column))] == [encoder.tokenizer.encode(column[0], add_special_tokens=False).ids]


def test_hashes_of_long_words_differ():
    """Two words of a and b whose polynomial hashes are equal modulo 2**64, whatever the base."""
    word, swap = "a", str.maketrans("ab", "ba")
    for _ in range(10):
        word += word.translate(swap)
    one, two, upper = (words(next(pieces(pa.array([w]))), fold_case=True).hash[0] for w in (word, word.translate(swap), word.upper()))
    assert one != two and one == upper


def test_token_files_round_trip(spark, odd_texts, tokenizer):
    files = token_records.write_tokens(table(spark, odd_texts), tokenizer, fresh_folder(spark, "tokens"))
    rows = token_records.read_tokens(spark, files).orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted((i for i, _ in odd_texts), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:k]) for k in range(len(rows))]
    first = files.first()
    last, zero = token_records.read_at(first.path, [first.documents - 1, 0])
    assert int.from_bytes(zero[:8], "little", signed=True) == -(1 << 63) and len(last) > 8
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_record(pa.BufferReader(token_records.frame(b"abc")[:-1] + b"x"))


def test_apportionment_follows_highest_quotients():
    rnd = random.Random(2)
    for _ in range(200):
        shares, seats = [rnd.choice([0, 1, 5, rnd.random() * 100]) for _ in range(6)], rnd.randrange(60)
        given = [0] * 6
        for _ in range(seats if sum(shares) else 0):
            given[max(range(6), key=lambda i: (shares[i] / (2 * given[i] + 1), -i))] += 1
        assert sum(mixture.apportion(shares, seats)) == sum(given)
        assert max(abs(a - b) for a, b in zip(mixture.apportion(shares, seats), given, strict=True)) <= 1


def test_mix_meets_targets(spark, odd_texts):
    docs = table(spark, odd_texts)
    sized = docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    rows = mixture.mixed(sized).select("row.*", "source_size", "target", "taken").collect()
    assert len(rows) == len(odd_texts) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    whole = mixture.mixed_documents(docs)
    assert whole.schema == docs.schema
    copies = Counter(r.text for r in whole.collect())
    taken = [(dict(odd_texts[:-2]).get(r.doc_id) if r.doc_id != 6 else None, r.taken, r["size"]) for r in rows]
    assert all(copies[text] == int(n / size + 0.5) for text, n, size in taken if text and size > 200)
    assert set(copies) <= {t for _, t in odd_texts}  # never cut
    assert mixture.targets([100, 100, 0], [5, 1, 2], 1.5, 2.0) == [200.0, 100.0, 0.0]


def test_longest_url_rule_wins(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    urls = ["http://a.EXAMPLE.com/en/1?q", "https://www.example.com/en/", "x://example.com/fr", "http://notexample.com/en/", "http://example.com", None, "none", "http://example.org/en/"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"),
        1: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        2: ("example.com", "/fr", "com/", "allow"),
        3: ("notexample.com", "/en/", "com/", "allow"),
        4: ("example.com", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("example.org", "/en/", None, "allow"),
    }


def test_warc_round_trip_and_filters(spark):
    pages = [(3, "http://a/\r\nX: y", "<p>é</p>"), (1, "http://b/", "<p>é</p>"), (2, None, None), (4, "http://c/", ""), (9, "http://d/", "WARC/1.1\r\n\r\n" * 40_000)]
    folder = fresh_folder(spark, "archives")
    warc.archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived(spark, folder).collect()}
    assert got == {1: (9, "response", None), 3: (9, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2), 9: (480_000, "response", None)}
    records = spark.read.format("warc").load(folder)
    assert {bytes(r.payload) for r in records.where("record_type = 'response'").collect()} == {"<p>é</p>".encode(), b"", pages[4][2].encode()}
    assert [r.target_uri for r in records.where("target_uri like 'http://c%'").select("target_uri").collect()] == ["http://c/"]


def test_quality_measures_and_empty_texts(spark, odd_texts):
    docs = table(spark, [*odd_texts, (50, "a b c\na b c\n \n a b c # <"), (51, "ok ok ok ok")])
    got = {r.doc_id: r for r in quality_rules.judged(docs, docs.where("doc_id = 11")).collect()}
    assert [got[50][m] for m in quality_rules.MEASURES] == [11, 11, 2, 1, 9]
    assert got[51].n_repeat_words == 4 and not got[0].kept and got[0].base_failed and got[11].kept


def test_substituted_benchmark_text_is_found(spark, odd_texts, monkeypatch):
    rnd = random.Random(6)
    item = prose(rnd, 40, 9000).split()
    changed = [("other" if k % 9 == 4 else w) for k, w in enumerate(item)]
    docs = table(spark, [*odd_texts, (70, "lead in " + " ".join(changed).upper() + " tail"), (71, " ".join(item[:12])), (72, prose(rnd, 300, 9000))])
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, ""), (4, "short item")], "item_id long, text string")
    for most in (decontamination.SENT_CHARS, 0):  # the benchmark sent to the tasks, or joined
        monkeypatch.setattr(decontamination, "SENT_CHARS", most)
        rows = decontamination.contaminated(docs, bench).collect()
        assert [(r.doc_id, r.item_id, r.start, r.n_words, r.n_equal) for r in rows] == [(70, 1, 2, 40, 36)]


def test_benchmark_runs_equal_brute_force():
    """Every alignment of every pair, without seeds; items and texts share whole and changed parts."""
    rnd = random.Random(21)
    items = [[rnd.choice("abcdefghijklmnopqrstuvwxyz") + str(rnd.randrange(20)) for _ in range(rnd.randrange(5, 60))] for _ in range(12)]
    items += [["x", "y"] * 20, ["z"] * 30, items[0][:20] + items[1][:20] + items[0][:20]]
    texts = []
    for _ in range(60):
        part = rnd.choice(items)
        part = part[rnd.randrange(5) :][: rnd.randrange(10, 60)]
        part = [w if rnd.random() > 0.04 else "other" for w in part]
        texts.append([f"q{rnd.randrange(999)}" for _ in range(rnd.randrange(9))] + part + rnd.choice(items)[:14])
    bench = decontamination.Benchmark([" ".join(i) for i in items])
    got = set()
    for piece in pieces(pa.array([" ".join(t) for t in texts])):
        got |= {(piece.first + text, item) for text, item, *_ in bench.matches(piece)}
    expected = set()
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            for shift in range(-len(item), len(text)):
                low, high = max(0, -shift), min(len(item), len(text) - shift)
                if high - low >= 13:
                    agree = np.array([item[k] == text[k + shift] for k in range(low, high)])
                    first, last = decontamination.best_run(agree)
                    # with at most one word replaced in any 13, a seed fits in between
                    if last - first >= 13 and all(agree[k : k + 13].sum() >= 12 for k in range(first, last - 12)):
                        expected.add((t, i))
    assert expected and expected <= got


def test_repeated_words_take_time_in_proportion():
    words_ = "again " * 20_000
    bench = decontamination.Benchmark([words_, "one two " * 10_000])
    began = time.process_time()
    found = list(bench.matches(next(pieces(pa.array([words_ + "one two " * 10_000])))))
    assert time.process_time() - began < 5
    assert found == [(0, 0, 0, 20_000, 20_000), (0, 1, 20_000, 20_000, 20_000)]


def test_repeated_passages_are_found_once(spark, odd_texts):
    rnd = random.Random(9)
    passage = prose(rnd, 80, 9000)
    near = passage.replace(passage.split()[40], "changed")
    docs = table(spark, [(20, f"intro\n{passage}\nend"), (21, near), (22, f"{prose(rnd, 70, 9000)}\n {passage}"), (23, "short line\n" * 9), (24, None)])
    rows = paragraphs.repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.kept_doc_id, r.kept_start) for r in rows] == [(21, 80, 20, 6), (22, 80, 20, 6)]
    text = docs.where("doc_id = 22").first().text
    assert text[rows[1].start : rows[1].end] == passage


def test_all_copies_of_a_passage_are_one_group(spark):
    # each copy resembles the original, but hardly another copy
    rnd = random.Random(31)
    original = prose(rnd, 150, 9000).split()
    copies = []
    for k in range(150):
        copy = original.copy()
        for at in rnd.sample(range(5, 145), 3):
            copy[at] = f"changed{k}at{at}"
        copies.append(" ".join(copy))
    # in a chain, each resembles its neighbours only
    link, chain = prose(rnd, 100, 9000).split(), []
    for k in range(30):
        link = link.copy()
        link[7 + 3 * k] = f"link{k}"
        chain.append(" ".join(link))
    docs = table(spark, list(enumerate([" ".join(original), *copies, *chain])))
    rows = paragraphs.repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.kept_doc_id) for r in rows) == [(k, 0) for k in range(1, 151)] + [(k, 151) for k in range(152, 181)]


def test_passages_are_found_wherever_lines_break(spark):
    rnd = random.Random(12)
    passage, exact = prose(rnd, 60, 9000), prose(rnd, 50, 9000)
    other = [prose(rnd, 90, 9000) for _ in range(6)]
    lines = "\n".join(" ".join(passage.split()[k : k + 9]) for k in range(0, 60, 9))
    texts = [f"{other[0]} {passage} é {exact} {other[1]}", f"é {other[2]} {passage} {other[3]}", f"{other[4]}\n{lines}\n{other[5]}", f"a {exact} b", f"a {exact[:-1]}_ b"]
    docs = table(spark, [*enumerate(texts), (7, texts[3]), (3, "short"), (None, None)])
    rows = paragraphs.repeated_passages(docs).orderBy("doc_id").collect()
    found = [(r.doc_id, texts[min(r.doc_id, 3)][r.start : r.end], r.n_words, r.kept_doc_id, r.kept_start) for r in rows if r.doc_id != 4]
    begin = texts[0].index(passage), texts[0].index(exact)
    assert found[:3] == [(1, passage, 60, 0, begin[0]), (2, lines, 60, 0, begin[0]), (3, exact, 50, 0, begin[1])]
    assert [(r.doc_id, r.kept_doc_id) for r in rows[3:]] == [(4, 3), (7, 3)]


def test_repeated_runs_equal_brute_force(spark):
    rnd = random.Random(8)
    source = [prose(rnd, 300, 9000).split() for _ in range(4)]
    texts = []
    for _ in range(25):
        cuts = [(rnd.choice(source), rnd.randrange(200), rnd.randrange(30, 90)) for _ in range(5)]
        texts.append(" ".join(w for text, at, n in cuts for w in text[at : at + n]))
    seen, expected = set(), set()
    for k, text in enumerate(texts):
        found = [(m.start(), m.end()) for m in WORD.finditer(text)]
        for at in range(len(found) - 49):
            run = tuple(text[found[at][0] : found[at + 49][1]].split())
            if run in seen:
                expected.update((k, start) for start, _ in found[at : at + 50])
            seen.add(run)
    rows = shared_runs.repeated_runs(table(spark, list(enumerate(texts)))).collect()
    covered = {(r.doc_id, r.start + m.start()) for r in rows for m in WORD.finditer(texts[r.doc_id][r.start : r.end])}
    assert expected and covered == expected


def test_network_learns_and_scores_any_length(monkeypatch):
    rnd = random.Random(3)
    good = [prose(rnd, rnd.randrange(20, 200)).encode() for _ in range(120)]
    bad = [t.replace(b" ", b"$$ ") for t in good]
    network = byte_network.train(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    scores = [byte_network.score(network, np.frombuffer(t, np.uint8)) for t in good[80:] + bad[80:]]
    assert np.mean([(s > 0.5) == (i < 40) for i, s in enumerate(scores)]) > 0.95
    assert 0 <= byte_network.score(network, np.empty(0, np.uint8)) <= 1
    whole = np.frombuffer(b" ".join(good + bad), np.uint8)
    expected = byte_network.strongest(network, whole)[0]
    for chunk in (100, 1000, len(whole) - 2):
        monkeypatch.setattr(byte_network, "CHUNK", chunk)
        assert np.allclose(byte_network.strongest(network, whole)[0], expected)


def test_empty_tables(spark, tokenizer):
    docs, folder = table(spark, []), fresh_folder(spark, "tokens")
    assert jaccard_join.similar_documents(docs).count() == 0
    assert paragraphs.repeated_passages(docs).count() == 0
    assert quality_rules.judged(docs, docs).count() == 0
    assert decontamination.contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert mixture.mixed_documents(docs).count() == 0
    assert token_records.read_tokens(spark, token_records.write_tokens(docs, tokenizer, folder)).count() == 0
    network = byte_network.fitted(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert byte_network.scored(docs, network).count() == 0
    assert 0 <= byte_network.scored(table(spark, [(1, None)]), network).first().score <= 1
    assert url_rules.judged_urls(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.lit(1).alias("host")), []).count() == 0
    assert docs.select(hash_tree.shard_of(F.col("doc_id"), hash_tree.even_tree(2, 3, 4))).count() == 0
    archives = fresh_folder(spark, "archives")
    warc.archive(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url"), F.col("text").alias("html"), F.lit(1).alias("record_type")), archives)
    assert warc.archived(spark, archives).count() == 0


def test_large_groups_of_looser_copies_give_few_pairs_to_verify(spark):
    """Sets that share 70 % never link at 80 %; nearly all of their pairs fall to the sketch."""
    rng = np.random.default_rng(5)
    common = rng.integers(1, 1 << 63, 361, np.uint64)

    def row(number, members):
        spread = mix(np.unique(members))
        sketch = jaccard_join.posted_sketch(jaccard_join.wide_sketch(spread), len(spread), 80)
        return number, len(spread), sketch.tolist()

    loose = [row(k, np.concatenate([common, rng.integers(1, 1 << 63, 77, np.uint64)])) for k in range(60)]
    near = [row(100 + k, np.concatenate([common, rng.integers(1, 1 << 63, 40, np.uint64)])) for k in range(20)]

    def passed(rows):
        table = spark.createDataFrame(rows, "id long, size long, parity array<long>")
        one, two = (table.select(*(F.col(c).alias(f"{c}_{s}") for c in table.columns)) for s in "ab")
        return one.crossJoin(two).where("id_a < id_b").where(jaccard_join.close(80, words=jaccard_join.POSTED_WORDS)).count()

    assert passed(loose) < 60 * 59 // 2 // 20
    assert passed(near) == 20 * 19 // 2
