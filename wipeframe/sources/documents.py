"""Export documents: XML text cells turned into one row per report.

An export document is UTF-8 XML whose root (any name) holds zero or more
``report`` children.  Parsing is the one step that Spark's own XML support
cannot do losslessly (``from_xml`` needs a fixed schema, groups children by
tag and re-types values such as ``007`` or ``1.10``), so it runs as an
Arrow-batched ``mapInArrow`` over the standard-library parser.  Everything
after the parse -- renaming, section routing, collision rules, joins,
cleaning -- is expressed with Spark column expressions.

Each report comes out as a pre-order list of its element ``nodes``.  A node
holds its tag, its ``@name`` attribute, whether it is a leaf, its text (for
leaves only) and ``anc``: the 1-based node positions of its ancestors below
the report, ending with itself.  Position ``i`` of the list is node ``i``, so
``element_at(nodes, p)`` resolves an ancestor in constant time.

Documents that cannot be read produce a single row with ``report_pos`` null
and ``reject`` set to ``null``, ``empty``, ``dtd`` or ``malformed``.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The batch functions below run inside Python workers; shipping them by value
# lets executors run them without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_TYPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("leaf", T.BooleanType()),
        T.StructField("value", T.StringType()),
        T.StructField("anc", T.ArrayType(T.IntegerType())),
    ]
)

PARSED_FIELDS = [
    T.StructField("report_pos", T.IntegerType()),
    T.StructField("reject", T.StringType()),
    T.StructField("n_chars", T.IntegerType()),
    T.StructField("nodes", T.ArrayType(NODE_TYPE)),
]

# Documents are parsed in runs of about this many bytes of text: their elements,
# as Python values, take many times the room of the text.
_SLICE_BYTES = 1 << 20

_ARROW_NODE = pa.struct(
    [
        ("tag", pa.string()),
        ("name", pa.string()),
        ("leaf", pa.bool_()),
        ("value", pa.string()),
        ("anc", pa.list_(pa.int32())),
    ]
)


class _DoctypeSeen(Exception):
    """Raised by the tree builder as soon as a DTD is declared."""


class _Builder(ET.TreeBuilder):
    # Comments and processing instructions are not inserted (the TreeBuilder
    # default), so they never count as elements and never split a text value.
    def doctype(self, name, pubid, system):
        raise _DoctypeSeen()


def parse_document(text: str | None):
    """Return ``(reject_reason, reports)`` for one document.

    ``reports`` is a list with one entry per ``report`` child of the root;
    each entry is a tuple of parallel lists ``(tags, names, leaf, values,
    anc)`` in pre-order.
    """
    if text is None:
        return "null", []
    if len(text) == 0:
        return "empty", []
    parser = ET.XMLParser(target=_Builder())
    try:
        parser.feed(text)
        root = parser.close()
    except _DoctypeSeen:
        return "dtd", []
    except ET.ParseError:
        return "malformed", []
    reports = []
    for report in root:
        if report.tag != "report":
            continue
        reports.append(_flatten_tree(report))
    return None, reports


def _flatten_tree(report):
    tags: list[str] = []
    names: list[str | None] = []
    leaf: list[bool] = []
    values: list[str | None] = []
    anc: list[tuple[int, ...]] = []
    stack = [(child, ()) for child in reversed(report)]
    while stack:
        element, parents = stack.pop()
        pos = len(tags) + 1
        mine = parents + (pos,)
        tags.append(element.tag)
        names.append(element.get("name"))
        anc.append(mine)
        if len(element):
            leaf.append(False)
            values.append(None)
            stack.extend((child, mine) for child in reversed(element))
        else:
            leaf.append(True)
            values.append(element.text)
    return tags, names, leaf, values, anc


def _parsed_batch(batch: pa.RecordBatch, content_col: str) -> pa.RecordBatch:
    contents = batch.column(content_col).to_pylist()
    row_index: list[int] = []
    report_pos: list[int | None] = []
    reject: list[str | None] = []
    n_chars: list[int] = []
    node_offsets = [0]
    node_valid: list[bool] = []
    tags: list[str] = []
    names: list[str | None] = []
    leaf: list[bool] = []
    values: list[str | None] = []
    anc_offsets = [0]
    anc_values: list[int] = []
    for i, text in enumerate(contents):
        reason, reports = parse_document(text)
        size = 0 if text is None else len(text)
        if reason is not None:
            row_index.append(i)
            report_pos.append(None)
            reject.append(reason)
            n_chars.append(size)
            node_offsets.append(node_offsets[-1])
            node_valid.append(False)
            continue
        for pos, (r_tags, r_names, r_leaf, r_values, r_anc) in enumerate(reports, 1):
            row_index.append(i)
            report_pos.append(pos)
            reject.append(None)
            n_chars.append(size)
            tags.extend(r_tags)
            names.extend(r_names)
            leaf.extend(r_leaf)
            values.extend(r_values)
            for chain in r_anc:
                anc_values.extend(chain)
                anc_offsets.append(len(anc_values))
            node_offsets.append(len(tags))
            node_valid.append(True)
    anc_array = pa.ListArray.from_arrays(
        pa.array(anc_offsets, pa.int32()), pa.array(anc_values, pa.int32())
    )
    node_struct = pa.StructArray.from_arrays(
        [
            pa.array(tags, pa.string()),
            pa.array(names, pa.string()),
            pa.array(leaf, pa.bool_()),
            pa.array(values, pa.string()),
            anc_array,
        ],
        fields=list(_ARROW_NODE),
    )
    nodes = pa.ListArray.from_arrays(
        pa.array(node_offsets, pa.int32()),
        node_struct,
        mask=pa.array([not v for v in node_valid], pa.bool_()),
    )
    kept = batch.drop_columns([content_col]).take(pa.array(row_index, pa.int32()))
    arrays = list(kept.columns) + [
        pa.array(report_pos, pa.int32()),
        pa.array(reject, pa.string()),
        pa.array(n_chars, pa.int32()),
        nodes,
    ]
    names_out = list(kept.schema.names) + [f.name for f in PARSED_FIELDS]
    return pa.RecordBatch.from_arrays(arrays, names=names_out)


def _slices(batch: pa.RecordBatch, content_col: str) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows that end once they hold ``_SLICE_BYTES`` of text."""
    start = size = 0
    for end, n in enumerate(pc.binary_length(batch.column(content_col)).to_pylist(), 1):
        size += n or 0
        if size >= _SLICE_BYTES or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, size = end, 0


def _parse_batches(content_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, content_col):
                yield _parsed_batch(part, content_col)

    return run


PARTITIONS_CONF = "wipeframe.parse.partitions"


def parse_reports(
    docs: DataFrame, content_col: str = "content", keep: Sequence[str] = ("source_id",)
) -> DataFrame:
    """Parse the XML in ``content_col``; one output row per report.

    The ``keep`` columns are carried through unchanged, so attributes of the
    source (landing time, site, request) never need a join back.  Rejected
    documents give one row with ``report_pos`` null and a ``reject`` reason.
    The parse is narrow: no shuffle, one task per input partition.  Where
    inputs are few large Parquet row groups, the session setting
    ``wipeframe.parse.partitions`` deals the documents out over so many tasks.
    """
    selected = docs.select(*keep, content_col)
    partitions = docs.sparkSession.conf.get(PARTITIONS_CONF, None)
    if partitions and not docs.isStreaming:
        selected = selected.repartition(int(partitions))
    out_schema = T.StructType(
        [f for f in selected.schema.fields if f.name != content_col] + PARSED_FIELDS
    )
    return selected.mapInArrow(_parse_batches(content_col), out_schema)
