from collections import Counter, defaultdict

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    documents,
    query_documents,
    conflicting_columns_preserved,
    collect_records,
    make_documents_with_duplicates,
)
from tickplay.llm import queries, queries_sql
from tickplay.llm.line_dedup import dedup_lines, build_keep_bitmaps

DUPLICATE_LINE = "a line of twenty-one."


def brute_force_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-(10**9) if doc_id is None else doc_id)
    owner_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def outcome(rows: list[dict]) -> Counter:
    return Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = query_documents(corpus_dir, queries_sql.LINE_DEDUP)
    assert_rows_equal(queries.line_dedup(spark, str(corpus_dir)), expected)


def test_matches_hand_computed_example(spark):
    short_line = "🙂" * 19
    two_doc_line = "only two documents have this"
    accented_line = "É is not lower-cased here"
    rows = [
        (
            1,
            f"{DUPLICATE_LINE}\n{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}",
        ),
        (
            2,
            f"{short_line}\n\t{DUPLICATE_LINE.upper()} \r\n{two_doc_line}\n{accented_line}",
        ),
        (
            3,
            f"{DUPLICATE_LINE}\n{short_line}\n{DUPLICATE_LINE}\n{accented_line.lower()}",
        ),
        (0, DUPLICATE_LINE),
        (4, None),
    ]
    assert_rows_equal(
        dedup_lines(documents(spark, rows)).select(
            "doc_id", "text", "n_lines", "n_dropped"
        ),
        [
            (0, "", 1, 1),
            (1, f"{short_line}\n{two_doc_line}\n{two_doc_line}\n{accented_line}", 5, 1),
            (2, f"{short_line}\n{two_doc_line}\n{accented_line}", 4, 1),
            (3, rows[2][1], 4, 0),
            (4, None, 1, 0),
        ],
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = make_documents_with_duplicates()
    actual = collect_records(dedup_lines(documents(spark, rows)))
    assert outcome(actual) == brute_force_dedup(rows)
    assert conflicting_columns_preserved(actual)


def test_high_frequency_lines_match_brute_force(spark):
    repetitive_text = "\n".join(["two documents repeat this line"] * 400)
    rows = [
        (doc_id, f"{DUPLICATE_LINE}\nline {doc_id // 3} of three documents")
        for doc_id in range(600)
    ]
    rows += [(700, repetitive_text), (701, repetitive_text)]
    assert outcome(
        collect_records(dedup_lines(documents(spark, rows)))
    ) == brute_force_dedup(rows)


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    lines = ["x"] * 1000
    lines[63] = lines[640] = DUPLICATE_LINE
    bitmaps_df = build_keep_bitmaps(
        documents(
            spark, [(1, "\n".join(lines)), (2, DUPLICATE_LINE), (3, DUPLICATE_LINE)]
        )
    )
    actual = {row.document.id: row.keep for row in bitmaps_df.collect()}
    assert actual == {1: {0: 2**63 - 1, 10: ~1}, 2: {0: ~1}}


def test_plan_range_partitions_by_hash_and_has_no_python_udfs(spark, capsys):
    dedup_lines(documents(spark, [(1, DUPLICATE_LINE)])).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(hash_high" in plan
    assert "Python" not in plan and "Arrow" not in plan
