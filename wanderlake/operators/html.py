"""Select HTML elements and extract their values using column expressions.

An element is an interval of node numbers (see `functions.outline`), and a selector is a chain of
containment lookups (see `functions.indexes`). Lookups stay within the page's row, so extraction
needs no shuffle.

A selector is a space-separated list of steps, such as 'div.text h3 a'. Each step selects the first
match inside the previous step's element. A step consists of an optional tag, `.token` for a class
token, and `[name=value]` for an exact attribute match, where a missing attribute counts as empty.
The empty selector matches the current element. Values extracted from a missing element are null.

Unclosed items nest, and each repeats the text of all later items, so a small page can produce more
text than fits in a row. Items are therefore selected and evaluated by node number. Their text is
extracted last and split across as many rows (`part`s of the page) as needed.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    raise_error,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wanderlake.functions import indexes, outline
from wanderlake.functions.indexes import Indexes
from wanderlake.functions.outline import OUTLINE_SCHEMA
from wanderlake.operators.lists import present

# Pickle the helper modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(indexes)
cloudpickle.register_pickle_by_value(outline)

# Emit an Arrow batch after roughly this much HTML, regardless of the session's batch size.
_CHARS_PER_BATCH = 1 << 20

# Target average text size per part, unless the page itself is longer.
CHARS_PER_PART = 1 << 22

# Fixed row size overhead per value, even an empty one.
_CHARS_PER_VALUE = 16

_SELECTOR_STEP_PATTERN = re.compile(
    r"(?=\S)([\w-]*)((?:\.[\w-]+)*)(?:\[([\w-]+)=([^\]]*)\])?(?:\s+|\Z)"
)

SelectorStep = frozenset[tuple[str, str]]

# An `Indexes` method and its argument. Methods not in `_INDEX_TYPES` return an integer array.
Index = tuple[Callable, object]
_INDEX_TYPES = {Indexes.landmark: "int", Indexes.pieces: "array<string>"}

_DESCENDANTS_SQL = "filter({}, node -> node > it AND node < ends[it])"


class Field(NamedTuple):
    """A value to extract from the element matching `selector`: a `text` mode or an attribute."""

    selector: str
    text: str | None = None
    attribute: str | None = None


def text(selector: str = "") -> Field:
    """Return a field for all text inside the element, untrimmed."""
    return Field(selector, text="plain")


def stripped_text(selector: str = "") -> Field:
    """Return a field for the element's text, trimming each text node before concatenation."""
    return Field(selector, text="stripped")


def attribute(selector: str, name: str) -> Field:
    """Return a field for the element's attribute called `name`."""
    return Field(selector, attribute=name.lower())


class Items(NamedTuple):
    """A list to extract from a page: its `nodes`, and functions for each node's size and value.

    If `is_divisible` is set, an item may span several parts. `read` is then called for each part
    with an extra predicate, which is true in exactly one part for each of the item's descendants.
    """

    nodes: Column
    size: Callable[[Column], Column]
    read: Callable[..., Column]
    is_divisible: bool = False


class Page:
    """Builds column expressions over a page, and a `reader` that evaluates them on a DataFrame.

    Elements are columns of node numbers. Selectors are scoped to the `within` element, which
    defaults to the page root.
    """

    def __init__(self) -> None:
        self._steps: dict[SelectorStep, int] = {}
        self._attributes: dict[str, int] = {}
        self._indexes: dict[Index, str] = {}

    def first(self, selector: str, within: Column | None = None) -> Column:
        """Return the element matched by the selector."""
        return self._first(_steps(selector), within)

    def has(self, selector: str, within: Column | None = None) -> Column:
        return self.first(selector, within).isNotNull()

    def each(self, selector: str, within: Column | None = None) -> Column:
        """Return the last step's matches in document order, or null if an earlier step has none."""
        *path, last_step = _steps(selector)
        step_id = self._number(last_step)
        matches = self._index(Indexes.matches, step_id)
        if within is None:
            return self._at(
                path,
                within,
                f"if(it IS NULL, NULL, {_DESCENDANTS_SQL.format(matches)})",
            )
        return self._at(path, within, self._all_inside(matches, step_id))

    def count(self, step: str, within: Column | None = None) -> Column:
        """Count the matches of a single selector step in constant time."""
        n_inside = self._index(Indexes.n_inside, self._number(*_steps(step)))
        return get(n_inside, self._first([], within))

    def nth(self, step: str, within: Column, index: Column) -> Column:
        """Return a single step's match at `index` in constant time. The index must be in range."""
        step_id = self._number(*_steps(step))
        start = get(self._index(Indexes.n_before, step_id), within)
        return get(self._index(Indexes.matches, step_id), start + index)

    def child(self, parent: Column, index: int) -> Column:
        """Return the child at the 0-based `index`, counting both elements and text nodes."""
        node_sql = "get(ends, " * index + "it + 1" + ")" * index
        return self._at([], parent, f"if({node_sql} < ends[it], {node_sql}, NULL)")

    def value(self, field: Field, within: Column | None = None) -> Column:
        if field.attribute:
            offset = self._attributes.setdefault(field.attribute, len(self._attributes))
            start = get("first_attribute", self.first(field.selector, within))
            return get("attributes", start + offset)
        index_kinds = Indexes.pieces, Indexes.n_before, Indexes.n_inside
        pieces, n_before, n_inside = (
            self._index(kind, field.text) for kind in index_kinds
        )
        concat_sql = f"array_join({self._all_inside(pieces, field.text)}, '')"
        sql = f"if({n_inside}[it] = 1, {pieces}[{n_before}[it]], {concat_sql})"
        return self._at(_steps(field.selector), within, sql)

    def size(self, fields: Sequence[Field], within: Column) -> Column:
        """Return an upper bound on the size of the field values without concatenating any text."""
        total = lit(_CHARS_PER_VALUE * len(fields)).cast("bigint")
        for field in fields:
            if field.attribute:
                size = octet_length(self.value(field, within))
            else:
                n_chars = self._index(Indexes.n_chars, field.text)
                size = get(n_chars, self.first(field.selector, within))
            total += coalesce(size, lit(0))
        return total

    def items(
        self, nodes: Column, fields: Sequence[Field], build_item: Callable[..., Column]
    ) -> Items:
        """Define one item per node by passing its fields to `build_item`, which must not return null."""
        return Items(
            nodes,
            lambda node: self.size(fields, node),
            lambda node: build_item(*(self.value(field, node) for field in fields)),
        )

    def reader(
        self,
        keep: Sequence[str],
        column_groups: Sequence[Mapping[str, Column]],
        lists: Mapping[str, Items],
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a transform returning `keep`, a 0-based `part`, `failure`, `column_groups` and `lists`.

        Each column group can reference earlier groups and `kept`, a struct of the `keep` columns;
        lists can reference all of them. A page has one part unless its lists exceed
        `CHARS_PER_PART`. Lists keep their full length in every part, and each item is null in all
        parts but one.

        A page that fails to parse is treated as empty, with its `error` and `html` recorded in
        `failure`. Other pages are unaffected.
        """
        sized_lists = {
            f"sized_{name}": _with_item_sizes(items) for name, items in lists.items()
        }
        projections = [
            _prevent_inlining(columns)
            for columns in (*column_groups, sized_lists)
            if columns
        ]

        size_exprs = (
            f"coalesce(aggregate({name}.size, 0L, (a, b) -> a + b), 0)"
            for name in sized_lists
        )
        capacity_sql = f"greatest({CHARS_PER_PART}, n_chars)"
        n_parts_sql = f"int(({' + '.join(['0L', *size_exprs])}) div {capacity_sql}) + 1"
        enumerate_sql = f"n -> transform(sequence(0, n - 1), part -> struct(part, n, {capacity_sql}))"
        parts_sql = f"transform(array({n_parts_sql}), {enumerate_sql})[0]"
        projections.append(expr(f"inline({parts_sql}) AS (part, n_parts, room)"))

        output_columns = [
            "kept.*",
            "part",
            "failure",
            *(name for group in column_groups for name in group),
        ]
        output_columns += [
            _select_part_items(items, f"sized_{name}").alias(name)
            for name, items in lists.items()
        ]

        def read_pages(pages: DataFrame) -> DataFrame:
            df = _outlines(
                pages, keep, list(self._steps), list(self._attributes), self._indexes
            )
            for projection in projections:
                df = df.select("*", projection)
            return df.select(output_columns)

        return read_pages

    def _first(self, steps: Sequence[SelectorStep], within: Column | None) -> Column:
        step_ids = tuple(map(self._number, steps))
        if within is None:
            return col(self._index(Indexes.landmark, step_ids)) if steps else lit(0)
        return get(self._index(Indexes.first, step_ids), within) if steps else within

    def _at(
        self, steps: Sequence[SelectorStep], within: Column | None, sql: str
    ) -> Column:
        """Evaluate `sql` with `it` bound to the element matched by `steps`."""
        empty_array, merge, finish = map(
            expr, ("array()", "(node, other) -> node", f"it -> {sql}")
        )
        return call_function(
            "aggregate", empty_array, self._first(steps, within), merge, finish
        )

    def _all_inside(self, index_column: str, target: indexes.SearchTarget) -> str:
        """Return SQL for the matches or text nodes in `index_column` that are inside `it`."""
        start, n_inside = (
            self._index(kind, target) for kind in (Indexes.n_before, Indexes.n_inside)
        )
        return f"transform(array_repeat({start}[it], {n_inside}[it]), (start, i) -> {index_column}[start + i])"

    def _number(self, step: SelectorStep) -> int:
        return self._steps.setdefault(step, len(self._steps))

    def _index(self, kind: Callable, argument: object) -> str:
        """Register an index if needed and return its column name."""
        return self._indexes.setdefault((kind, argument), f"index_{len(self._indexes)}")


def extract_section(
    pages: DataFrame,
    container: str,
    row: str,
    fields: Mapping[str, Field],
    id_column: str = "page_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract repeated elements as rows with the id, `keep`, `position` and one column per field.

    Each match of the `row` selector in the page's first `container` produces a row, with fields
    extracted relative to that match. Pages are deduplicated by id, except in streaming queries,
    where that would require unbounded state. There is no rejects output, so a parse error fails
    the job rather than silently dropping the page.
    """
    page = Page()
    section = page.items(page.each(f"{container} {row}"), list(fields.values()), array)
    source_pages = pages.select(struct(id_column, *keep).alias("origin"), "html")
    extracted = source_pages.transform(
        page.reader(["origin"], [], {"section": section})
    )
    valid_section = when(isnull("failure"), col("section"))
    extracted = extracted.select(
        col("origin")[id_column].alias("id"),
        "origin",
        "part",
        valid_section.otherwise(raise_error(col("failure.error"))).alias("section"),
    )
    if not pages.isStreaming:
        extracted = extracted.dropDuplicates(["id", "part"])
    field_columns = (
        col("item")[index].alias(name) for index, name in enumerate(fields)
    )
    return present(extracted, ["origin"], "section").select(
        "origin.*", "position", *field_columns
    )


def _outlines(
    pages: DataFrame,
    keep: Sequence[str],
    steps: list[SelectorStep],
    attributes: list[str],
    wanted: Mapping[Index, str],
) -> DataFrame:
    """Parse pages into nodes, `wanted` indexes, `n_chars`, `failure` and a `kept` struct of `keep`."""
    full_schema = StructType.fromDDL(
        f"{OUTLINE_SCHEMA}, n_chars int, failure struct<error string, html string>"
    )
    arrow_type = to_arrow_type(full_schema)
    index_only_columns = ["matches", "texts"]
    index_ddl = (
        f"{name} {_INDEX_TYPES.get(kind, 'array<int>')}"
        for (kind, _), name in wanted.items()
    )
    output_fields = [
        field for field in full_schema if field.name not in index_only_columns
    ]
    output_fields += StructType.fromDDL(f"struct<{', '.join(index_ddl)}>")

    def build_indexed_batch(
        outlines: list[tuple], passthrough: pa.Array
    ) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_struct_array(pa.array(outlines, arrow_type))
        batch_indexes = Indexes(batch)
        batch = batch.drop_columns(index_only_columns)
        columns = [
            *batch.columns,
            *(kind(batch_indexes, argument) for kind, argument in wanted),
            passthrough,
        ]
        return pa.record_batch(columns, [*batch.column_names, *wanted.values(), "kept"])

    def try_parse(html: str, matcher: dict) -> tuple:
        try:
            return *outline.outline(html, matcher), len(html), None
        except Exception as error:
            return *outline.outline("", matcher), 0, (repr(error), html)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matcher = outline.TagMatcher(steps, attributes)
            outlines = []
            n_chars = 0
            for n_read, cell in enumerate(batch["html"], 1):
                html = (cell.as_py() or b"").decode(errors="replace")
                outlines.append(try_parse(html, matcher))
                n_chars += len(html)
                if n_chars >= _CHARS_PER_BATCH or n_read == batch.num_rows:
                    yield build_indexed_batch(
                        outlines, batch["kept"][n_read - len(outlines) : n_read]
                    )
                    outlines, n_chars = [], 0

    input_df = pages.select(struct(*keep).alias("kept"), col("html").cast("binary"))
    return input_df.mapInArrow(
        parse_batches, StructType([*output_fields, input_df.schema["kept"]])
    )


def _prevent_inlining(columns: Mapping[str, Column]) -> Column:
    """Wrap the columns in a generator so the optimizer cannot inline them at each use."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def _with_item_sizes(items: Items) -> Column:
    return transform(
        items.nodes,
        lambda node: struct(node.alias("node"), items.size(node).alias("size")),
    )


def _select_part_items(items: Items, sized_column: str) -> Column:
    """Return this part's items, assigned by hash so patterns in the input cannot skew one part."""

    def read_if_assigned(item: Column) -> Column:
        split_index = pmod(col("part") + F.hash(item["node"]).cast("bigint"), "n_parts")
        if not items.is_divisible:
            return when(split_index == 0, items.read(item["node"]))
        n_splits = ceil(item["size"] / col("room"))
        value = items.read(
            item["node"], lambda node: pmod(F.hash(node), n_splits) == split_index
        )
        return when(split_index < n_splits, value)

    return transform(sized_column, read_if_assigned)


def _steps(selector: str) -> list[SelectorStep]:
    steps = list(_SELECTOR_STEP_PATTERN.finditer(selector))
    if "".join(step[0] for step in steps) != selector.lstrip():
        raise ValueError(f"unsupported selector: {selector!r}")
    return [_build_selector_step(*step.groups()) for step in steps]


def _build_selector_step(
    name: str, class_tokens: str, key: str | None, value: str | None
) -> SelectorStep:
    conditions = [(".", token) for token in class_tokens.split(".")[1:]]
    conditions += [("", name.lower())] if name else []
    conditions += [(key.lower(), value)] if key else []
    return frozenset(conditions)


def _substitute_placeholder(value: str, sql: str) -> str:
    return re.sub(r"\bit\b", value, sql)
