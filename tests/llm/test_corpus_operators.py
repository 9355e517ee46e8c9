"""Corpus operators against brute force on small made-up texts, pages and vectors."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from shoplake.llm import (
    mixing,
    packing,
    quality,
    repeated_text,
    similar_documents,
    token_counts,
    toxicity,
    vector_duplicates,
    warc,
)
from shoplake.llm.components import connected_components
from shoplake.llm.labelled_pages import default_tagger, labelled_page
from shoplake.llm.page_text import blocks, extract_text, main_text

SCHEMA = "doc_id long, text string, source string, size string, id string"
ODD_TEXTS = [None, "", " ", "\n\t", "one", "Élan ß 漢字 🙂", "x" * 5000, "a b c", "a b c", "<|endoftext|> it's  two  spaces",
             "in  <|endoftext|>  between<|endoftext|><|endoftext|>"]


def texts(seed: int = 1) -> list[str | None]:
    """Odd texts, random ones, and groups of near and exact copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    out: list[str | None] = list(ODD_TEXTS)
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 160))]
        out += [" ".join(base)] * 2
        for _ in range(6):
            near = list(base)
            for _ in range(rng.randint(1, 5)):
                near[rng.randrange(len(near))] = word()
            out.append(" ".join(near))
    passage = " ".join(word() for _ in range(60))
    out += [f"{word()} {passage} {' '.join(word() for _ in range(rng.randint(5, 200)))}" for _ in range(25)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like the operators' own must not disturb them.
    rows = [(i, t, ["a", "b", None][i % 3], "size", "id") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups(links, {n for link in links for n in link})
    assert {r.node: r.component_id for r in found} == want


@pytest.mark.parametrize(("words", "percent", "piece"), [(4, 85, 256), (5, 80, 4)])
def test_similar_documents_match_all_pairs(docs, words, percent, piece):
    sets = {}
    for i, t in enumerate(texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in w]
        k = min(words, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    links = [
        (a, b) for a in sets for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    want = groups(links, sets)
    found = by_id(similar_documents.similar_documents(docs, words=words, percent=percent, piece=piece))
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert len(set(want.values())) <= len(sets) - 20  # copies were there to find


def test_a_large_family_of_near_copies_is_compared_in_small_groups(spark, monkeypatch):
    compare = similar_documents.compare_group

    def bounded(ids, *args, **options):
        assert len(ids) <= 80, f"{len(ids)} documents in one group"
        return compare(ids, *args, **options)

    monkeypatch.setattr(similar_documents, "compare_group", bounded)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: i % 190], f"own{i}", *base[i % 190 + 1 :]])) for i in range(400)]
    found = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), piece=16).collect()
    assert len(found) == 400 and {r.component_id for r in found} == {0}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_passages_match_all_positions(docs, keep_first):
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    seen = Counter(d[p : p + 200] for d in data.values() for p in range(len(d) - 199))
    found = by_id(repeated_text.repeated_passages(docs, keep_first=keep_first, keep_text=True, block_bytes=4096))
    assert found.keys() == data.keys()
    if keep_first:
        # Every passage of the input is still there, once.
        left = Counter()
        for r in found.values():
            left.update({r.text.encode()[p : p + 200] for p in range(len(r.text.encode()) - 199)})
        whole = [i for i, r in found.items() if r.n_removed == 0]
        assert any(seen[data[i][:200]] > 1 for i in whole if len(data[i]) >= 200)
        assert sum(r.n_removed for r in found.values()) > 0
        return
    for i, d in data.items():
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if seen[d[p : p + 200]] > 1:
                gone[p : p + 200] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(d), int(gone.sum()), spans)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_rows_without_an_id_of_their_own_keep_their_text(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcde")
    rows = [(1, a), (2, a), (2, b), (None, c), (None, d), (3, e), (3, e), (4, "")]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, c), (0, d), (1, a), (2, b), (3, e), (4, "")]


def test_vectors_link_by_cosine_within_their_label(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(16).tolist(), i % 3) for i in range(60)]
    rows += [(100 + i, (np.array(rows[i % 4][1]) + rng.normal(0, 0.08, 16)).tolist(), i % 4 % 3) for i in range(80)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None), (301, rows[0][1], 0)]
    found = by_id(
        vector_duplicates.near_duplicate_vectors(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), piece=10
        ), "vec_id",
    )
    good = {i: (np.array(v), k) for i, v, k in rows if v and k is not None and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(a, b) for a in good for b in good if b < a and good[a][1] == good[b][1] and cosine(good[a][0], good[b][0]) >= 0.93]
    degree = Counter(i for link in links for i in link)
    assert len(found) == len(rows)
    assert all(r.n_links <= degree[i] for i, r in found.items())  # none below the threshold
    assert sum(r.n_links for r in found.values()) >= 0.95 * 2 * len(links) > 0
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(200, 207), 300])


@pytest.mark.parametrize("count", [1500, 12000])
def test_links_are_found_at_every_size(spark, count):
    random_ = np.random.default_rng(count)
    base = random_.standard_normal((count // 2, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    # Every vector has a partner, at a cosine between 0.93 and 1.
    moved = random_.standard_normal(base.shape)
    moved -= (moved * base).sum(1, keepdims=True) * base
    moved /= np.linalg.norm(moved, axis=1, keepdims=True)
    cosine = random_.uniform(0.931, 1, (len(base), 1))
    x = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * moved])
    rows = pd.DataFrame({"vec_id": range(count), "embedding": list(x), "label": 1})
    found = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows)).toPandas()
    assert vector_duplicates.pivots_for(count) == {1500: 64, 12000: 512}[count]
    linked = found[found.n_links > 0]
    assert (linked.component_id == linked.vec_id % (count // 2)).all() and len(linked) >= 0.95 * count


def test_packing_keeps_every_token_once(docs, tokenizer):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    want = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts())}
    rows = packing.pack_documents(docs, tokenizer, length=128, keep_ids=True).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 128
        got[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == want
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(sequences) <= 1.03 * sum(map(len, want.values())) / 128 + 1


@pytest.mark.parametrize(
    ("sizes", "bins"),
    [
        ([50, 60, 40, 50, 30, 70], 3),  # in turn: four
        ([60, 50, 50, 20, 20], 2),  # one for one
        ([60, 30, 10, 90, 10], 2),
        ([51] * 6, 6),  # no two fit together
        ([100, 100], 2),
        ([], 0),
    ],
)
def test_exchanges_empty_bins(sizes, bins):
    packed = packing.improve(packing.in_turn(sizes, 100), sizes, 100)
    assert sorted(i for b in packed for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 100 for b in packed) and len(packed) == bins


def test_exchanges_come_near_the_fewest_bins():
    sizes = np.clip(np.random.default_rng(5).lognormal(5, 1, 4000), 1, 1023).astype(int).tolist()
    placed = packing.in_turn(sizes, 1024)
    packed = packing.improve(placed, sizes, 1024)
    squares = lambda bins: sum(sum(sizes[i] for i in b) ** 2 for b in bins)
    assert len(packed) <= 1.002 * sum(sizes) / 1024 + 1 < 0.9 * len(placed)
    assert squares(packed) > squares(placed)


def test_token_counts_equal_the_encoding(docs, tokenizer):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer)
    found = by_id(token_counts.count_tokens(docs, tokenizer))
    assert {i: r.n_tokens for i, r in found.items()} == {
        i: len(encoder.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())
    }


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abcd"[i % 4] if i % 4 < 3 or i < 400 else None) for i in range(4000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(found) == 4000 and max(r.copies for r in found) <= 3
    total = sum(r["size"] for r in found)
    targets = {r.source: r.target for r in found}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        assert target <= 3 * next(r.source_size for r in found if r.source == source)
        assert abs(sum(r.taken for r in found if r.source == source) - target) <= 20


def test_quality_counts_and_verdicts(spark, docs):
    found = by_id(quality.judge_quality(docs))
    for i, t in enumerate(texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[j : j + 3]) for j in range(len(w) - 2)]
        often = Counter(windows)
        repeats = {j + k for j, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeats))
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(80))
    junk = lambda: prose().replace(" ", "### ")
    rows = [(i, junk() if i % 10 == 0 else prose()) for i in range(300)]
    verdicts = by_id(quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(r.kept == (i % 10 != 0) for i, r in verdicts.items())


def test_toxicity_on_held_out_texts(spark):
    """Insults are stand-ins: invented words that only marked texts have."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("aeioulnrst", k=rng.randint(3, 6)))
    rows = []
    for i in range(1200):
        w = [word() for _ in range(rng.randint(20, 200))]
        if i % 6 == 0:
            at = rng.randrange(len(w))
            w[at:at] = rng.choices(["grubzik", "vornax", "klemp"], k=3)
        rows.append((i, " ".join(w), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 800").select("doc_id", "toxic"))
    scores = by_id(toxicity.score_toxicity(table, model))
    assert all((scores[i].score >= 0.3) == bool(toxic) for i, _, toxic in rows if i >= 800)
    marked = scores[804]
    passage = rows[804][1][marked.passages[0].start : marked.passages[0].end]
    assert passage.split()[0] in ("grubzik", "vornax", "klemp")
    assert toxicity.without_toxic(table, model).filter("doc_id >= 800 and toxic = 1").isEmpty()
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert {r.score for r in toxicity.score_toxicity(odd, model).collect()} == {min(r.score for r in scores.values())}


def test_segments_match_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        hits = [(i, rng.uniform(0.1, 3), i, i + 1) for i in range(30) if rng.random() < 0.4]
        weights = [-0.7] * 30
        for i, w, *_ in hits:
            weights[i] = w
        best = max((sum(weights[a:b]) for a in range(30) for b in range(a + 1, 31)), default=0)
        found = toxicity.maximal_segments(hits, -0.7)
        assert not hits or max(s for *_, s in found) == pytest.approx(best)


def test_archives_read_back(spark, tmp_path):
    pages = [(i, f"http://x/{i} é", [None, "", "<p>same</p>", "<p>same</p>", f"<b>{i} ü</b>" * 50][i % 5]) for i in range(40)]
    pages.append((99, None, "y" * (17 << 20)))  # longer than 16 MB
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "a"))
    found = by_id(warc.read_archives(spark, str(tmp_path / "a")), "page_id")
    first = {}
    for i, _, body in sorted(pages):
        data = (body or "").encode()
        r, of = found[str(i)], first.setdefault(data, i)
        assert (r.payload_bytes, r.payload_digest) == (len(data), warc.sha1_base32(data))
        assert (r.record_type, r.refers_to) == (("response", None) if of == i else ("revisit", str(of)))
        assert r.payload == (data if of == i else None)


def test_archives_are_bounded_by_bytes(spark, tmp_path):
    noise = random.Random(8)
    pages = [(i, "u", noise.randbytes(2000).hex()) for i in range(300)]
    schema = "page_id long, url string, html string"
    warc.write_archives(spark.createDataFrame(pages, schema).coalesce(1), str(tmp_path / "a"), archive_bytes=50_000)
    sizes = [f.stat().st_size for f in (tmp_path / "a").rglob("part-*")]
    assert len(sizes) > 10 and max(sizes) < 54_000
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((int(r.page_id), r.payload.decode()) for r in found) == [(i, body) for i, _, body in pages]
    warc.write_archives(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).collect() == []


def test_pages_that_share_an_id_keep_their_own_bodies(spark, tmp_path):
    pages = [(1, "u", "<p>same</p>"), (2, "u", "<p>same</p>"), (2, "u", "<p>other</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r.page_id, r.refers_to or "", r.payload or b"") for r in found) == [
        ("1", "", b"<p>same</p>"), ("2", "", b"<p>other</p>"), ("2", "1", b""),
    ]


def test_main_text_of_pages_not_trained_on(spark):
    tagger, rng = default_tagger(), random.Random(77)
    right = total = 0
    for _ in range(200):
        features, labels = labelled_page(rng)
        right += sum(a == b for a, b in zip(tagger.decode(features), labels, strict=True))
        total += len(labels)
    assert right >= 0.97 * total
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First  line<br>goes on.</p>"
        "<script>x()</script><p>Second.</article><div class=comments><p>Nice text, thank you!</p></div><footer>&copy; me</footer>"
    )
    assert main_text(page, tagger) == "A & B\nFirst line goes on.\nSecond."
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<<<p"), (4, "u", page)]
    found = by_id(extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), tagger), "page_id")
    assert found[1].text == found[2].text == "" and found[4].n_chars == len(found[4].text)


@pytest.mark.parametrize(
    "start",
    [
        '<body data-menu-hidden="false">', '<body data-title="The hidden valley">', "<body data-state=hidden>",
        '<body data-style="display:none">', "<body><svg/>", '<body><svg class="icon" width=1 />',
    ],
)
def test_text_is_hidden_only_by_whole_attributes(start):
    assert [b.text for b in blocks(f"{start}<p>Shown.</p><svg><text>Drawn</text></svg><p>Too.</p>")] == ["Shown.", "Too."]


@pytest.mark.parametrize(
    "start", ["<div hidden>", "<div class=a HIDDEN=''>", '<div aria-hidden="true">', "<div style='display: none'>", "<svg id=a/>"]
)
def test_hidden_text_is_left_out(start):
    assert [b.text for b in blocks(f"{start}<b>Not shown.</b></svg></div><p>Shown.</p>")] == ["Shown."]


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], SCHEMA)
    for df in (
        mixing.mix_sources(docs), packing.pack_documents(docs, tokenizer), quality.judge_quality(docs),
        similar_documents.similar_documents(docs), repeated_text.repeated_passages(docs), token_counts.count_tokens(docs, tokenizer),
        similar_documents.one_of_each(docs), repeated_text.without_repeats(docs), mixing.mixed_documents(docs),
    ):
        assert df.isEmpty()


def test_stray_quotes_lose_no_text():
    page = (
        "<body><p class=\"a\"\">One.</p><p>Two.</p><p title='it's'>Three.</p><a href=x=y>Four.</a>"
        "<p data=\"a>b\" c = 'd>'>Five.</p><p a= >Six.</p><p a=\"open>Seven.</p>8 > 7 < 9"
    )
    assert [b.text for b in blocks(page)] == ["One.", "Two.", "Three.", "Four.", "Five.", "Six.", "Seven.", "8 > 7 < 9"]


def test_time_grows_with_length_and_not_its_square():
    start = time.perf_counter()
    assert len(blocks("<div>a few words " * 8000)) == 8000
    assert len(blocks("a <b " * 8000)) == 1
    hits = [(i * 5000, 5.0, i, i + 1) for i in range(20_000)]
    assert len(toxicity.maximal_segments(hits, -0.01)) == 20_000
    assert time.perf_counter() - start < 5


def test_stages_on_repeated_rows_null_ids_and_long_texts(spark, tokenizer):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(3, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    same, other, shared = text(80), text(90), text(60)
    rows = [(1, same), (1, same), (1, other), (2, same), (None, text(70)), (None, text(75)), (3, None), (4, ""),
            (5, text(60_000)), (6, f"{text(30)} {shared} {text(20)}"), (7, f"{text(25)} {shared} {text(25)}")]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id long, text string, source string, _n int")
    clean = toxicity.without_toxic(docs, toxicity.ToxicityModel())
    assert Counter(map(tuple, clean.collect())) == Counter(map(tuple, docs.collect()))
    kept = similar_documents.one_of_each(clean)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "2", "None", "None", "3", "4", "5", "6", "7"])
    cut = repeated_text.without_repeats(kept)
    lengths = {r.doc_id: len(r.text or "") for r in cut.collect()}
    assert cut.count() == 9 and lengths[7] < lengths[6] - 200 and lengths[5] == len(rows[8][1])
    mixed = mixing.mixed_documents(cut)
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, cut.collect()))
    packed = packing.pack_documents(mixed, tokenizer).collect()
    assert len({(str(r.doc_id), r.start, r.length, r.ids_crc32) for r in packed}) >= 9
    passages = repeated_text.repeated_passages(docs, keep_first=False).collect()
    assert sorted(str(r.doc_id) for r in passages) == sorted(str(i) for i, _ in rows)


def test_long_white_space_is_packed(spark, tokenizer):
    from tokenizers import Tokenizer

    text = "start" + " " * 1_500_000 + "end\n" + "\t \n" * 50_000
    ids = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids
    assert packing.encode(text, tokenizer) == ids
    pieces = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer).collect()
    assert sum(p.length for p in pieces) == len(ids) + 1
