"""Each corpus operator against a plain version of its rule, on small made-up tables with odd rows."""

import collections
import hashlib
import itertools
import random
import re
import time

import pytest
import xxhash

from tickvault.llm import components, exact_dedup, host_rules, mixing, secrets, sentencepiece_words, simhash, toxicity, warc

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ro") for b in ("den", "fas", "gul", "tor", "vix", "zam")]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """(doc_id, text, source): copies, near copies, empty, null and long texts, repeated and null ids."""
    rng = random.Random(5)
    made = [(i, sentence(rng, rng.randint(1, 400)), f"s{i % 4}") for i in range(150)]
    long = sentence(rng, 600)
    changed = long.split(" ")
    made += [(200 + i, long, "s0") for i in range(40)] + [(260, long.replace(" ", "\t \n"), None)]
    for i in range(30):
        changed[rng.randrange(600)] = "other"
        made.append((300 + i, " ".join(changed), "s1"))
    made += [(400, None, "s2"), (401, "", "s2"), (402, " \n", None), (403, "One", ""), (404, "one", "s9"),
             (None, long, "s3"), (None, None, None), (3, "again", "s3"), (3, "again", "s3"), (405, "x" * 50_000, "s3")]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    # columns that operators do not read, with names they might use themselves
    data = [(*r, "x", 1, None) for r in rows]
    spark.createDataFrame(data, "doc_id long, text string, source string, digest string, size int, lang string"
                          ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowest(ids):
    return min((i for i in ids if i is not None), default=None)


def test_exact_groups(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = sorted((str(i), str(lowest(g)), len(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)
    got = exact_dedup.exact_groups(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.digest.hex()) for r in got) == want
    assert sum(r._row == r.keep_row for r in got) == len(groups)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_perfect_hash_uses_every_slot_once():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    sizes, bits, slots = exact_dedup.build_hash(keys)
    assert sorted(slots) == list(range(5000))
    assert (exact_dedup.find_slots(keys, sizes, bits) == slots).all()


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 160)]
    links = chain + star + [(200, 201), (201, 200), (300, 300)]
    got = collections.defaultdict(set)
    for r in components.components(spark.createDataFrame(links, "a long, b long")).collect():
        got[r.root].add(r.node)
    assert sorted(map(sorted, got.values())) == [list(range(61)), list(range(100, 160)), [200, 201]]


def plain_fingerprint(text):
    ws = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words(text)]
    shingles = [" ".join(ws[i:i + 4]) for i in range(len(ws) - 3)] or [" ".join(ws)] * bool(ws)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints, reach=4):
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= reach:
            parent[root(i)] = root(j)
    return [root(i) for i in range(len(prints))]


def test_near_groups(docs, rows):
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    roots = grouped(prints)
    lows = {r: lowest(i for (i, _, _), x in zip(rows, roots) if x == r) for r in roots}
    want = sorted((str(i), p, str(lows[r])) for (i, _, _), p, r in zip(rows, prints, roots))
    got = simhash.near_groups(docs).collect()
    assert sorted((str(r.doc_id), r.print % 2**64, str(r.component_id)) for r in got) == want
    assert simhash.drop_near_copies(docs).count() == len(set(roots))


def test_links_of_dense_fingerprints(spark):
    """Made-up fingerprints around two centres that are only linked by a chain, and strays."""
    rng = random.Random(2)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    centres = [rng.getrandbits(64), rng.getrandbits(64)]
    prints = {flip(c, rng.randint(0, 6)) for c in centres for _ in range(150)} | {rng.getrandbits(64) for _ in range(200)}
    prints |= {flip(p, 4) for p in list(prints)[:80]}
    prints = sorted(prints)
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    found = components.components(simhash.close_links(spark.createDataFrame(signed, "print long"))).collect()
    roots = {r.node % 2**64: r.root for r in found}
    got, want = collections.defaultdict(set), collections.defaultdict(set)
    for p, r in zip(prints, grouped(prints)):
        want[r].add(p)
        got[roots.get(p, ("alone", p))].add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_fuzzy_keys_survive_every_placing_of_four_errors():
    import numpy as np

    rng, keys = random.Random(3), simhash.FuzzyKeys()
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a ^ sum(1 << x for x in rng.sample(range(64), 4))
        k, owner = keys(np.array([a, b], np.uint64))
        assert set(k[owner == 0]) & set(k[owner == 1])


def test_mix_meets_the_targets(docs, rows):
    size = collections.Counter()
    for _, text, source in rows:
        size[source] += len(words(text))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, full, left = {}, set(), float(size.total())
    while True:  # share, fix the sources above their limit, share the rest again
        open_ = [s for s in order if s not in full]
        shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if shares[s] > 3 * size[s]]
        if not over:
            break
        for s in over:
            target[s] = 3.0 * size[s]
            full.add(s)
            left -= target[s]
    target |= shares
    got = mixing.mix(docs.withColumnRenamed("lang", "x").drop("size")).collect()
    assert sorted((str(r.doc_id), r.size) for r in got) == sorted((str(i), len(words(t))) for i, t, _ in rows)
    found = {(r.source_size, round(r.target, 6)) for r in got}
    assert found == {(size[s], round(target[s], 6)) for s in order}
    for source_size, goal in found:
        own = [r for r in got if (r.source_size, round(r.target, 6)) == (source_size, goal)]
        assert all(0 <= r.uses <= 3 for r in own)
        alike = sum((size[s], round(target[s], 6)) == (source_size, goal) for s in order)
        assert abs(sum(r.uses * r.size for r in own) - alike * goal) <= alike * max(r.size for r in own)
    again = mixing.mix(docs).collect()
    assert sorted((r._row, r.uses) for r in got) == sorted((r._row, r.uses) for r in again)


def test_mix_takes_repeated_rows_one_by_one(spark):
    made = [(1, "a b c d e f g h i j", "copies")] * 400 + [(i, "a b c d e f g h i j", "single") for i in range(2, 402)]
    got = mixing.mix(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    for source in (lambda r: r.doc_id == 1, lambda r: r.doc_id > 1):
        own = [r for r in got if source(r)]
        assert abs(sum(r.uses * r.size for r in own) - own[0].target) <= 10


CLASHING = {"_row": "'x'", "_uses": "array(1)", "_copy": "'y'", "file": "true", "at": "'z'", "doc": "1.5D", "_metadata": "'m'"}


@pytest.mark.parametrize("dropping", [
    exact_dedup.drop_copies, simhash.drop_near_copies, mixing.mixed_documents,
    lambda docs: toxicity.drop_toxic(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))])
def test_columns_may_have_any_name(docs, dropping):
    plain = docs.select("doc_id", "text", "source")
    more = plain.selectExpr("*", *(f"{v} AS `{k}`" for k, v in CLASHING.items()))
    got, want = dropping(more), dropping(plain)
    assert got.dtypes == more.dtypes
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("listing", [
    exact_dedup.exact_groups, simhash.near_groups, mixing.mix, host_rules.judge, secrets.find_secrets])
def test_results_do_not_depend_on_other_columns(docs, listing):
    plain = docs.select("doc_id", "text", "source")
    more = plain.selectExpr("*", *(f"{v} AS `{k}`" for k, v in CLASHING.items()))
    rows = lambda found: sorted(map(str, found.drop("_row", "keep_row").collect()))
    assert rows(listing(more)) == rows(listing(plain))


def test_document_measures():
    rng = random.Random(4)
    texts = [None, "", "  \n", "a b", "é# $\nb\n\nb\n b", *(" ".join(rng.choice("abc") for _ in range(n)) for n in range(4, 40)),
             sentence(rng, 300) + "\n" + sentence(rng, 3), ("p q r s t " * 3)]
    for text in texts:
        ws = words(text)
        windows = [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert host_rules.measure(text) == (
            len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_host_verdicts_drop_only_bad_hosts(spark):
    made = [("good", i % 10 == 0) for i in range(300)] + [("bad", i % 10 != 0) for i in range(300)] + [("new", True), (None, False)]
    made += [(f"h{i}", j < i % 3) for i in range(20) for j in range(30)]
    got = {r.host: r.host_failed for r in host_rules.host_verdicts(
        spark.createDataFrame(made, "source string, base_failed boolean")).collect()}
    assert [h for h, failed in got.items() if failed] == ["bad"] and len(got) == 24


def test_segments_are_the_maximal_ones():
    rng = random.Random(6)

    def plain(scores, low=0, high=None):
        """The best segment, then the same to its left and right."""
        high = len(scores) if high is None else high
        best = max(((sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return plain(scores, low, a) + [(a, b - 1)] + plain(scores, b, high)

    times = []
    for n in (20_000, 40_000):  # falling starts and falling ends: no segment joins another
        started = time.process_time()
        assert len(toxicity.segments([(2 * i, 1.0 - i / 1e6) for i in range(n)], -0.5)) >= 1
        assert len(toxicity.segments([(10 * i, 1.0) for i in range(n)], -0.7)) == n
        times.append(time.process_time() - started)
    assert times[1] < 3 * times[0] + 0.1
    for _ in range(200):
        line = [round(rng.uniform(0.5, 3), 3) if rng.random() < 0.3 else -0.7 for _ in range(rng.randint(0, 25))]
        got = toxicity.segments([(i, s) for i, s in enumerate(line) if s > 0], -0.7)
        assert [(a, b) for a, b, _ in got] == plain(line)


def test_toxicity_on_held_out_documents(spark, tmp_path):
    """Made-up insults ("grobnik...") stand in for toxic words."""
    rng = random.Random(7)
    made = []
    for i in range(900):
        ws = sentence(rng, rng.randint(20, 300)).split(" ")
        if i % 5 == 0:
            for _ in range(max(2, len(ws) // 25)):
                ws[rng.randrange(len(ws))] = "grobnik" + rng.choice(["", "a", "et", "ovi"])
        made.append((i, " ".join(ws), int(i % 5 == 0)))
    made += [(None, "grobnik grobnika", None), (901, None, 1), (902, "", 0)]
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    frame.write.parquet(str(tmp_path / "d"))
    stored = spark.read.parquet(str(tmp_path / "d"))
    got = toxicity.score_documents(stored.select("doc_id", "text"), stored.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in got.where(toxicity.held_out()).collect()}
    right = [(scores[i] >= toxicity.TOXIC) == bool(t) for i, x, t in made if i in scores and x and t is not None]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
    assert got.where("doc_id in (901, 902)").agg({"score": "max"}).first()[0] == 0
    nothing = toxicity.score_documents(stored.select("doc_id", "text"), stored.select("doc_id", "toxic").limit(0))
    assert nothing.agg({"score": "max"}).first()[0] == 0


def test_short_words_can_be_toxic(spark):
    """The made-up insult "zob" stands in for toxic words of three letters."""
    rng = random.Random(9)
    made = [(i, sentence(rng, 40) + " zob, zob zob!" * (i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    frame = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    got = toxicity.score_documents(frame.select("doc_id", "text"), frame.select("doc_id", "toxic")).collect()
    assert all((r.score >= toxicity.TOXIC) == (r.doc_id % 5 == 0) for r in got)


def test_encoding_equals_the_library_and_comes_back(docs, rows):
    import numpy as np
    import sentencepiece

    model = sentencepiece_words.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = sentencepiece_words.WordEncoder(model)
    texts = [*{t for _, t, _ in rows if t}, "  a  b ", "日本 語\n\tétude 😀", "key=ZX81-0x7f", " ", "aaaaaaaaaaaaaaaaaaa"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(np.array(ids)) == text
    got = sentencepiece_words.encode_column(docs, model, check="same")
    assert got.where("text is null").where("piece_ids is not null or same is not null").isEmpty()
    assert got.where("not same").isEmpty() and got.count() == len(rows)
    back = sentencepiece_words.decode_column(got.withColumnRenamed("text", "was"), model)
    assert back.where("not text <=> was").isEmpty()


def test_secrets_of_made_up_credentials(spark, tmp_path):
    """All credentials here are made up for the test."""
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexa, mixed = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    made = [(i, f"é {sentence(rng, 9)} Api_Key: '{draw(mixed, 32)}' and {draw(hexa, 40)}, id-2024-{sentence(rng, 2).replace(' ', '-')}")
            for i in range(60)]
    made += [(100, f"see {draw(mixed, 32)} there"), (101, "token=abc password==x secret:hunter22 passwd = 'abcdef'"),
             (102, "AKIA" + "A1B2" * 4 + " AKIASHORT " + "a" * 23 + " " + "b" * 24), (103, None), (104, ""), (105, sentence(rng, 50))]
    spark.createDataFrame(made, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    rules = [("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    for i, text in made:
        found = sorted((m.start(), k, kind, m.end()) for k, (kind, p, g, n) in enumerate(rules)
                       for m in re.finditer(p, text or "") if len(m[g]) >= n)
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(got[i].spans.split(","))
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(f[2] == k for f in found) for k, *_ in rules]
    assert got[100].spans == "format:4:36" and got[105].spans == ""


def test_unlabelled_credentials_of_a_labelled_format_are_found(spark):
    """Recall on made-up credentials that stand without a name, and on made-up ordinary tokens."""
    rng = random.Random(11)
    mixed = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    draw = lambda: "".join(rng.choice(mixed) for _ in range(24))
    path = lambda: sentence(rng, 4).replace(" ", rng.choice("-/_"))
    made = [(i, f"token={draw()} {path()}") for i in range(300)] + [(1000 + i, f"{draw()} {path()}") for i in range(100)]
    got = secrets.find_secrets(spark.createDataFrame(made, "doc_id long, text string")).collect()
    learned = {r.doc_id: [s.start for s in r.learned] for r in got}
    assert sum(0 in learned[1000 + i] for i in range(100)) >= 90
    assert sum(25 in learned[1000 + i] for i in range(100)) + sum(bool(learned[i]) for i in range(300)) <= 4


def test_short_credentials_are_found_and_words_are_not(spark):
    """Labelled passwords of ten characters, the same format without a name, and ordinary words; all made up for the test."""
    rng = random.Random(12)
    draw = lambda: "".join(rng.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(10))
    made = [(i, f"{sentence(rng, 30)} password: {draw()} {sentence(rng, 5)}") for i in range(200)]
    made += [(1000 + i, f"{draw()} {sentence(rng, 30)} deadbeef facade") for i in range(100)]
    got = secrets.find_secrets(spark.createDataFrame(made, "doc_id long, text string")).collect()
    learned = {r.doc_id: [(s.start, s.stop) for s in r.learned] for r in got}
    assert sum((0, 10) in learned[1000 + i] for i in range(100)) >= 90
    assert sum(len(v) for v in learned.values()) <= 102


def test_long_tokens_are_scored_whole():
    token = "k" * 100 + "2024"
    assert secrets.candidates(f"a {token} b", [], secrets.tokens_from(6)) == [(2, token)]
    taken = [(0, 40, 0, ""), (5, 10, 1, ""), (60, 70, 0, "")]
    text = "".join("x" if i % 20 else " " for i in range(100))
    plain = [(m.start(), m[0]) for m in re.finditer("x{16,}", text) if not any(a < m.end() and m.start() < b for a, b, *_ in taken)]
    assert secrets.candidates(text, taken, secrets.tokens_from(16)) == plain and len(plain) == 2


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(9)
    body = "<p>é\r\n\r\nWARC/1.1\r\n" + sentence(rng, 300)
    made = [(i, f"http://www.h{i % 5}.org/p?q={i % 3}", sentence(rng, rng.randint(1, 400))) for i in range(80)]
    made += [(100 + i, "https://h1.org/a b", body) for i in range(20)] + [(130, None, None), (131, "x", ""), (132, "x", "short"),
                                                                          (133, "x", "short"), (None, "x", body),
             (2**40, "http://[abc/", "y"), (-2**63, "http://]", "y"), (2**63 - 1, "//", "z" * 2000), (2**63 - 1, "//", "z" * 2000)]
    spark.createDataFrame(made, "page_id long, url string, html string").repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    got = warc.archive_pages(spark, str(tmp_path)).collect()
    most = {}
    for i, _, html in made:
        most[html or ""] = max(most.get(html or "", -2**64), -2**64 if i is None else i)
    repeated = 0  # of two equal rows with the largest id, one is stored
    want = []
    for i, _, html in made:
        data = (html or "").encode()
        repeated += i == 2**63 - 1
        other = most[html or ""] if len(data) >= 1000 and (i != most[html or ""] or repeated == 2) else None
        want.append((str(i), len(data), hashlib.sha1(data).hexdigest(), "response" if other is None else "revisit", other))
    assert sorted(((str(r.page_id), *r[1:5]) for r in got), key=str) == sorted(want, key=str)
    order = [(r.url_key, r.captured_at, r.archive, r.record_offset) for r in got]
    assert order == sorted(order)


def test_empty_tables(spark, empty, tmp_path):
    for found in (exact_dedup.exact_groups(empty), simhash.near_groups(empty), mixing.mix(empty), host_rules.judge(empty),
                  secrets.find_secrets(empty), sentencepiece_words.encode_column(empty, sentencepiece_words.read_model()),
                  toxicity.score_documents(empty, spark.createDataFrame([], "doc_id long, toxic int")),
                  exact_dedup.drop_copies(empty), mixing.mixed_documents(empty)):
        assert found.count() == 0
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert warc.archive_pages(spark, str(tmp_path)).count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    """Every stage keeps clean documents and all columns; copies, near copies and toxic documents go."""
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rng = random.Random(12)
    made = [(i, sentence(rng, 60) + " grobnik grobnik grobnik" * (i % 6 == 0), "ab"[i % 2]) for i in range(600)]
    long = sentence(rng, 300).split(" ")
    made += [(1000, " ".join(long), "a"), (1001, "  ".join(long), "b"), (1002, " ".join(long[:-1] + ["else"]), "b"), (1003, None, None)]
    spark.createDataFrame(made, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    frame = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    clean = [i for i in range(600) if i % 6]
    expected = {"toxicity": clean + [1000, 1001, 1002, 1003], "exact dedup": clean + [1000, 1002, 1003], "near dedup": clean + [1000, 1003]}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, frame, str(tmp_path))
        out.write.parquet(str(tmp_path / f"stage-{n}"))
        columns, frame = frame.columns, spark.read.parquet(str(tmp_path / f"stage-{n}"))
        if name in expected:
            assert frame.columns == columns and ids(frame) == expected[name], name
    assert frame.where("text is not null and piece_ids is null").isEmpty() and not frame.isEmpty()
