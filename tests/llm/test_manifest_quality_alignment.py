"""Manifests, quality rules and token alignment against plain versions, odd rows included.

All texts here are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import alignment, manifest, quality

ODD = [None, "", " \n ", "hi", "two  spaces and a ﬁ", "Ünï çødé 👍 text 12,000.5 don't", "<|endoftext|> <s> plain", "a\nb\tc " * 40, "x" * 3000]


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _climb(levels, at, digest):
    """Siblings from a node to the top of its tree, and the top once the node has another digest."""
    beside = []
    for nodes in levels[:-1]:
        run = nodes[at - at % 3:at - at % 3 + 3]
        beside += [n for i, n in enumerate(run) if i != at % 3]
        digest = _hash(*[digest if i == at % 3 else n for i, n in enumerate(run)])
        at //= 3
    return beside, digest


@pytest.mark.parametrize("sizes", [{"one": 1}, {None: 4, "a": 2300, "b": 1, "é": 28, "z": 9}, {"a": 2187, "b": 2188}])
def test_manifest_matches_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 10007, name, _hash(str(name), str(i)), _hash(str(name), str(i)) if i % 3 else _hash("changed", str(i)))
            for name, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(rows, "id long, place string, leaf string, tree string")  # names that the code uses too
    got = {(r.id, r.leaf): r for r in manifest.manifest(table.repartition(5), "id", "place", "leaf", "tree").collect()}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _levels([r[2] for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in sources}
    top = _levels([trees[s][-1][0] for s in sources])
    assert len(got) == len(rows)
    for key, source, leaf, other in rows:
        r = got[key, leaf]
        beside, folded = _climb(trees[source], trees[source][0].index(leaf), other)
        more, folded = _climb(top, sources.index(source), folded)
        assert (r.subroot, r.root, r.proof_sha256) == (trees[source][-1][0], top[-1][0], _hash(*beside, *more))
        assert (r.folded_root, r.verified) == (folded, leaf == other)


def test_manifest_of_repeated_null_and_no_rows(spark):
    rows = [(None, "a", "x", "x"), (1, "a", "y", "y"), (1, "a", "y", "y"), (1, None, "z", "q")]
    table = spark.createDataFrame(rows, "id long, source string, leaf string, found string")
    got = manifest.manifest(table, "id", "source", "leaf", "found").collect()
    assert len(got) == 4 and {r.root for r in got} == {_hash("z", _hash("x", "y", "y"))}
    assert [r.verified for r in got if r.leaf == "z"] == [False] and sum(r.verified for r in got) == 3
    assert manifest.manifest(table.limit(0), "id", "source", "leaf", "found").count() == 0
    texts = spark.createDataFrame([("é", None)], "a string, b long").select(manifest.leaf_hash(F.col("a"), F.col("b")))
    assert texts.first()[0] == _hash("2:é-")


def test_versions_share_untouched_nodes():
    tree = manifest.build([_hash(str(i)) for i in range(20)], 3)
    other = manifest.with_leaf(tree, manifest.steps(13, 3), "new")
    assert other.digest == manifest.build([_hash(str(i)) if i != 13 else "new" for i in range(20)], 3).digest
    assert other.children[0] is tree.children[0] and other.children[1].children[0] is tree.children[1].children[0]
    assert other.children[1] is not tree.children[1]


def _plain_statistics(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_rule_statistics_match_a_plain_count():
    rng = random.Random(5)
    texts = ODD + ["a b c d e a b c d e", "a b c d e b c d e a b c d e", "a a a a a a", "a b\n \n \na b\n# $"]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) + "\n" + "é#" * rng.randint(0, 3) for _ in range(200)]
    assert [quality.statistics(t)[:5] for t in texts] == [_plain_statistics(t) for t in texts]


def test_odd_texts_fall_to_the_forest(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    good = [" ".join(rng.choices(words, k=rng.randint(30, 90))) + "." for _ in range(600)]
    bad = [" ".join(w + rng.choice(("&&", "$$$", "##")) for w in rng.choices(words, k=40)) for _ in range(120)]
    table = spark.createDataFrame([*enumerate([*good, *bad, *ODD]), (None, good[0]), (0, good[0])], "doc_id long, text string")
    table = table.withColumn("score", F.lit("mine")).withColumn("key", F.lit(1))
    marks = spark.createDataFrame([(i, int(i < 600)) for i in range(0, 720, 2)] + [(None, 0), (3, None)], "doc_id long, quality int")
    got = quality.judge_quality(table, marks).collect()
    assert len(got) == 731
    kept = {r.doc_id: r.kept for r in got}
    held = [i for i in range(1, 720, 2)]
    assert sum(kept[i] == (i < 600) for i in held) > 0.97 * len(held)
    assert all(r.base_failed and not r.kept for r in got if r.n_words < 10)
    assert all(r.kept != r.base_failed for r in quality.judge_quality(table, marks.limit(0)).collect())
    assert quality.judge_quality(table.limit(0), marks).count() == 0


def test_alignment_matches_a_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    a, b = Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    rng = random.Random(8)
    texts = ODD + [" ".join(rng.choices(["the", "house", "unbelievable", "straße", "12", "don't,", "x\ny"], k=30)) for _ in range(60)]
    entries = alignment.CachedTokenizer(open(a_file).read(), True).entries()
    spell_b = lambda i: bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def ends(ids, spell):
        out, at = [], 0
        for i in ids:
            at += len(spell(i))
            out.append(at)
        return out

    linked, want = defaultdict(Counter), {}
    for n, text in enumerate(texts):
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(entries.__getitem__, ids_a)) != whole or b"".join(map(spell_b, ids_b)) != whole:
            ids_a, ids_b = [], []
        ends_a, ends_b = ends(ids_a, entries.__getitem__), ends(ids_b, spell_b)
        common, groups, links, i, j = sorted(set(ends_a) & set(ends_b)), [], [], 0, 0
        for end in common:
            k, m = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
            links.append((ids_a[k - 1], ids_b[m - 1]))
            linked[ids_b[m - 1]][ids_a[k - 1]] += 1
            i, j = k, m
        want[n] = (len(ids_a), len(ids_b), links, _hash(";".join(groups)) if groups else "")
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("block", F.lit("mine")).repartition(3)
    got = {r.doc_id: r for r in alignment.align_tokenizers(table, a_file, b_file).collect()}
    assert len(got) == len(texts) and sum(bool(links) for _, _, links, _ in want.values()) > 60
    for n, (n_a, n_b, links, digest) in want.items():
        r = got[n]
        counts = [linked[y][x] for x, y in links]
        best = sum(c == max(linked[y].values()) for c, (_, y) in zip(counts, links, strict=True))
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == (
            n_a, n_b, len(links), len(links), best, sum(counts), digest)
    assert alignment.align_tokenizers(table.limit(0), a_file, b_file).count() == 0
