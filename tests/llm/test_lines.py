"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

from random import Random

import pytest

from tests.llm import samples
from tests.llm.samples import generate_text, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples
from wanderlake.llm.lines import deduplicate_lines


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def expected_deduplicated_lines(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if line.strip(" "):
                candidates = (
                    other for other in seen if abs(len(other) - len(line)) <= max_edits
                )
                if any(edit_distance(line, other) <= max_edits for other in candidates):
                    removed.append(index)
                seen.add(line)
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, deduplicated, len(lines), removed))
    return results


def mutate_line(rng: Random, line: str) -> str:
    for _ in range(rng.randrange(5)):
        pos = rng.randint(0, len(line))
        line = line[:pos] + rng.choice(["", *"abé😀 "]) + line[pos + rng.randrange(2) :]
    return line


@pytest.mark.parametrize("options", [(0,), (1,), (2,), (1, 3), (2, 4)])
def test_removes_only_lines_within_edit_distance_of_earlier_line(
    spark, many_partitions, options
):
    max_edits = options[0]
    rng = Random(max_edits)
    base_lines = [
        "",
        "ab",
        "a" * 8,
        *("".join(rng.choices("abé😀", k=n)) for n in range(3, 20)),
    ]
    lines = [mutate_line(rng, rng.choice(base_lines)) for _ in range(360)]
    rows = [(n, "\n".join(lines[n::60])) for n in range(60)]
    first_execution_id = samples.next_execution_id(spark)
    assert_same_rows(
        deduplicate_lines(table(spark, rows), *options),
        expected_deduplicated_lines(rows, max_edits),
    )
    samples.assert_no_python_udfs(spark, first_execution_id)


def test_handles_edge_cases_long_lines_and_conflicting_columns(spark):
    long_line = generate_text(1, 12_000).replace("\n", " ")
    repeated_chars = "z" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_line}\n \n \n{repeated_chars}"),
        (
            4,
            f"{long_line[:50_000]}#{long_line[50_001:]}\n\nown line\n{repeated_chars}z",
        ),
        (5, "said twice\nsaid twice\nfrom nobody"),
        (5, "said twice\nsaid twice\nfrom nobody"),
        (6, "swapped ab\nswapped ba"),
        (None, "from nobody"),
    ]
    expected = [
        (1, None, 0, []),
        (2, "", 1, []),
        (*rows[2], 4, []),
        (4, "\nown line", 4, [0, 3]),
        (5, "said twice", 3, [1, 2]),
        (5, "said twice", 3, [1, 2]),
        (*rows[6], 2, []),
        (None, "from nobody", 1, []),
    ]
    assert_same_rows(
        deduplicate_lines(with_conflicting_columns(table(spark, rows))), expected
    )


def test_handles_megabyte_lines_and_thousands_of_near_duplicates(
    spark, many_partitions
):
    line = "".join(Random(0).choices("abcdé€😀😁 ", k=1_000_000))
    one_edit, two_edits = (
        line[:700_000] + line[700_001:],
        f"{line[:600_000]}##{line[600_002:]}",
    )
    near_duplicates = [
        (n, f"posted by {chr(0x4E00 + n)} today") for n in range(10, 3_000)
    ]
    result = deduplicate_lines(
        table(spark, [(1, line), (2, one_edit), (3, two_edits), *near_duplicates])
    )
    unchanged = result.filter("size(removed_lines) = 0").select("doc_id")
    assert_same_rows(unchanged, [(1,), (3,), (10,)])


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(deduplicate_lines(table(spark, []))) == []
