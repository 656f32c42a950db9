import hashlib
from itertools import groupby

import pytest

from arealis.llm.manifest import Manifest, ManifestSpec
from arealis.llm.merkle_log import MerkleForest
from arealis.operators.ranking import number_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    collect_rows,
)

FIELDS = ("doc_id", "text", "source")


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields):
    return sha256_hex(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_levels(nodes, arity):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append(
            [
                sha256_hex(*levels[-1][i : i + arity])
                for i in range(0, len(levels[-1]), arity)
            ]
        )
    return levels


def build_merkle_proof(levels, index, arity):
    steps = []
    for nodes in levels[:-1]:
        start = index - index % arity
        steps.append(
            {
                "left": "".join(nodes[start:index]),
                "right": "".join(nodes[index + 1 : start + arity]),
            }
        )
        index //= arity
    return steps


def reference_manifest(entries, arity):
    """Build a reference manifest from ``(source, doc_id, leaf)`` entries.

    Return the tree levels per source, the root hash, and the subroot and proof of each leaf's first occurrence.
    """
    sorted_entries = sorted(
        entries,
        key=lambda x: (
            x[0] is not None,
            (x[0] or "").encode(),
            x[1] is not None,
            *x[1:],
        ),
    )
    trees = {
        source: build_merkle_levels([x[2] for x in group], arity)
        for source, group in groupby(sorted_entries, lambda x: x[0])
    }
    top_levels = build_merkle_levels(
        [levels[-1][0] for levels in trees.values()], arity
    )
    proofs = {}
    for tree_index, levels in enumerate(trees.values()):
        for index, leaf in enumerate(levels[0]):
            proofs.setdefault(
                leaf,
                (
                    levels[-1][0],
                    build_merkle_proof(levels, index, arity)
                    + build_merkle_proof(top_levels, tree_index, arity),
                ),
            )
    return trees, top_levels[-1][0], proofs


def traverse_postorder(levels, arity, level, index):
    children = (
        range(index * arity, min((index + 1) * arity, len(levels[level - 1])))
        if level
        else ()
    )
    descendants = [
        node
        for child in children
        for node in traverse_postorder(levels, arity, level - 1, child)
    ]
    return [*descendants, (level, index, levels[level][index])]


def make_corpus():
    generator = TextGenerator(31)
    source_sizes = {
        "web": 244,
        None: 10,
        "": 1,
        "é": 2,
        "z": 9,
        "Z": 28,
        "😀": 3,
        "\uffff": 4,
    }
    sources = [source for source, size in source_sizes.items() for _ in range(size)] + [
        f"s{i}" for i in range(4)
    ]
    rows = [
        (doc_id, generator.prose(2), source)
        for doc_id, source in zip(generator.sample(range(-50, 900), 305), sources)
    ]
    edge_cases = [
        *EDGE_CASE_ROWS,
        (None, "no id"),
        (7, "one id"),
        (7, "two texts"),
        (8, "long " * 10**5),
    ]
    rows += [(*row, "odd") for row in edge_cases]
    return [*rows, rows[-2], rows[-2]]


def table(spark, rows):
    conflicting_columns = {
        name: ["extra"] * len(rows)
        for name in ("tree", "digest", "index", "leaf", "proof")
    }
    return make_documents_df(
        spark,
        rows,
        clashing=True,
        source=[row[2] for row in rows],
        **conflicting_columns,
    )


def assert_logs_match_reference(manifest, rows):
    arity = manifest.recipe.arity
    trees, root, _ = reference_manifest(
        [(row[2], row[0], hash_leaf(*row)) for row in rows], arity
    )
    expected = [
        ("" if source is None else f"/{source}", position, *node)
        for source, levels in trees.items()
        for position, node in enumerate(
            traverse_postorder(levels, arity, len(levels) - 1, 0)
        )
    ]
    assert manifest.root == root
    assert sorted(
        tuple(row.values()) for row in collect_rows(manifest.groups.log())
    ) == sorted(expected)


@pytest.mark.parametrize(("arity", "block_levels"), [(3, 2), (3, 6), (2, 3)])
def test_roots_proofs_and_log_match_reference(spark, arity, block_levels):
    rows = make_corpus()
    _, root, proofs = reference_manifest(
        [(row[2], row[0], hash_leaf(*row)) for row in rows], arity
    )
    manifest = Manifest.build(
        table(spark, rows), ManifestSpec(FIELDS, arity=arity, block_levels=block_levels)
    )
    audit_rows = collect_rows(manifest.audit(table(spark, rows[::-1])))
    assert manifest.root == root and sorted(
        row["leaf"] for row in audit_rows
    ) == sorted(hash_leaf(*row) for row in rows)
    for row in audit_rows:
        assert (row["subroot"], row["proof"]) == proofs[row["leaf"]]
        assert row["verified"] and row["folded_root"] == row["root"] == root
    assert_logs_match_reference(manifest, rows)


def test_saved_manifest_detects_modified_added_and_deleted_rows(spark, tmp_path):
    rows = [(i, f"text {i}", "ab"[i % 2]) for i in range(8)] + [(8, None, "a")]
    original_manifest = Manifest.build(table(spark, rows), ManifestSpec(FIELDS))
    original_manifest.save(str(tmp_path))
    with pytest.raises(FileExistsError):
        original_manifest.save(str(tmp_path))

    manifest = Manifest.load(spark, str(tmp_path))
    # Simulate corruption: edit a text, replace a null with "", change a row's source, insert a row and delete one.
    modified_df = table(
        spark,
        [
            *rows[:5],
            (5, "text 5!", "b"),
            (8, "", "a"),
            (6, "text 6", "b"),
            (9, "new", "c"),
        ],
    )
    audit_by_key = {
        row["key"]: row for row in collect_rows(manifest.audit(modified_df))
    }
    assert sorted(key for key, row in audit_by_key.items() if row["verified"]) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert [audit_by_key[key]["leaf"] for key in (5, 8, 6, 9)] == [
        hash_leaf(*rows[5]),
        hash_leaf(*rows[8]),
        None,
        None,
    ]
    assert (
        audit_by_key[5]["folded_root"] not in (None, original_manifest.root)
        and audit_by_key[9]["verified"] is False
    )
    assert sorted(
        row["key"] for row in collect_rows(manifest.missing(modified_df))
    ) == [5, 6, 7, 8]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    single_row_df = table(spark, [(1, "é", None)])
    [row] = collect_rows(
        Manifest.build(single_row_df, ManifestSpec(FIELDS)).audit(single_row_df)
    )
    assert (
        row["root"] == row["subroot"] == row["leaf"] == sha256_hex("1:1", "2:é", "-")
        and row["proof"] == []
    )

    empty_manifest = Manifest.build(table(spark, []), ManifestSpec(FIELDS))
    assert (
        empty_manifest.root is None
        and collect_rows(empty_manifest.audit(table(spark, []))) == []
    )
    assert [
        row["verified"] for row in collect_rows(empty_manifest.audit(single_row_df))
    ] == [False]


def test_extending_saved_manifest_matches_full_rebuild(spark, tmp_path):
    initial_ids = {
        "outgrows its tiers": range(9),
        "full page": range(3),
        "idle": range(5),
        None: range(0, 16, 2),
    }
    appended_ids = {
        "outgrows its tiers": range(9, 30),
        "full page": [3],
        "new": range(4),
        None: [7, 8, 8, 99],
    }
    initial_rows, appended_rows = (
        [(i, f"text {i}", source) for source in ids for i in ids[source]]
        for ids in (initial_ids, appended_ids)
    )
    initial_rows += [(None, "no id", "odd"), (1, None, "odd")]
    appended_rows += [
        (None, "no id", "odd"),
        (None, "none either", "odd"),
        (1, "", "odd"),
    ]
    Manifest.build(
        table(spark, initial_rows), ManifestSpec(FIELDS, block_levels=1)
    ).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path)).extended(table(spark, appended_rows))
    assert_logs_match_reference(manifest, initial_rows + appended_rows)
    verified_flags = [
        row["verified"]
        for row in collect_rows(
            manifest.audit(table(spark, initial_rows + appended_rows))
        )
    ]
    assert verified_flags == [True] * len(initial_rows + appended_rows)


def test_append_rebuilds_only_last_page_of_each_tier(spark, monkeypatch):
    rows = [(i, f"text {i}", "web") for i in range(203)]
    manifest = Manifest.build(
        table(spark, rows[:200]), ManifestSpec(FIELDS, block_levels=2)
    )
    page_counts = []

    def spy_build_pages(forest, nodes_df, build_pages=MerkleForest._build_pages):
        page_counts.append(
            nodes_df.where("tree = '/web'").select("block").distinct().count()
        )
        return build_pages(forest, nodes_df)

    monkeypatch.setattr(MerkleForest, "_build_pages", spy_build_pages)
    assert_logs_match_reference(manifest.extended(table(spark, rows[200:])), rows)
    assert page_counts == [1, 1, 1, 0]


def test_empty_manifest_can_be_extended_and_empty_append_is_noop(spark):
    rows = [(i, f"text {i}", "web") for i in range(4)]
    docs_df = table(spark, rows)
    empty_df = table(spark, [])
    assert_logs_match_reference(
        Manifest.build(empty_df, ManifestSpec(FIELDS))
        .extended(docs_df)
        .extended(empty_df),
        rows,
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, monkeypatch):
    session, file_counts = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def spy_number_rows(*args):
        numbered_df = number_rows(*args)
        file_counts.append(len(numbered_df.inputFiles()))
        return numbered_df

    monkeypatch.setattr("arealis.llm.manifest.number_rows", spy_number_rows)
    rows = [(1, "same row", "web")] * 2000
    assert_logs_match_reference(
        Manifest.build(table(session, rows), ManifestSpec(FIELDS)), rows
    )
    assert file_counts[0] >= 4
