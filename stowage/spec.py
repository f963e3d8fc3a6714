"""Table specifications: schemas, keys, time columns and the parent/child relation.

Everything in the library is generic over a :class:`TableSpec` and a
:class:`Relation`; ``WORKFLOW`` and ``RESULT`` are the two specs of the
job-tracking store (parent jobs and their result rows).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Wall-clock zone of the operational store; archive times are instants.
LOCAL_ZONE = "Asia/Shanghai"

# Partition column of both archives: the parent's local creation date.
ARCHIVE_DATE = "archive_date"

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_NTZ = T.TimestampNTZType()
_TS = T.TimestampType()


def _struct(pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


WORKFLOW_FIELDS = [
    ("workflow_id", _S), ("workflow_type", _S), ("workflow_name", _S), ("user", _S),
    ("workflow_input", _S), ("workflow_output", _S), ("log", _S), ("workflow_status", _S),
    ("priority", _I), ("tag", _S), ("create_time", _NTZ), ("update_time", _NTZ),
    ("batch_id_id", _S), ("hook", _S), ("device", _S), ("tos_id", _S), ("device_num", _I),
    ("data_source", _S), ("category", _S), ("upload_ttl", _D), ("bag_nums", _I), ("metric", _S),
]

RESULT_FIELDS = [
    ("id", _S), ("input_md5", _S), ("output_md5", _S), ("log", _S), ("metric", _S),
    ("create_time", _NTZ), ("update_time", _NTZ), ("workflow_id_id", _S),
    ("error_details", _S), ("error_stage", _S), ("error_type", _S),
]

_CHANGE = [("_seq", T.LongType()), ("_op", _S), ("_ts", _NTZ)]
CHANGE_FIELDS = _CHANGE + WORKFLOW_FIELDS

COPY_LEDGER_FIELDS = [
    ("attempt_id", T.LongType()), ("table_name", _S), ("window_start", _NTZ),
    ("window_end", _NTZ), ("attempt", _I), ("status", _S), ("rows_copied", T.LongType()),
    ("started_at", _NTZ), ("finished_at", _NTZ), ("message", _S),
]

WORKFLOW_SCHEMA = _struct(WORKFLOW_FIELDS)
RESULT_SCHEMA = _struct(RESULT_FIELDS)
CHANGE_SCHEMA = _struct(CHANGE_FIELDS)
RESULT_CHANGE_SCHEMA = _struct(_CHANGE + RESULT_FIELDS)
COPY_LEDGER_SCHEMA = _struct(COPY_LEDGER_FIELDS)


@dataclass(frozen=True)
class TableSpec:
    """A source table: its name, key, time column, schema and archive mapping.

    ``renames`` maps source column names to archive column names and
    ``rounded`` lists double columns the archive stores as rounded ints.
    ``required`` columns must be non-NULL in any archive write.
    """

    name: str
    key: str
    time_col: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)
    rounded: tuple[str, ...] = ()
    ledger_name: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def time_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]

    def archive_name(self, column: str) -> str:
        return self.renames.get(column, column)

    @property
    def archive_columns(self) -> list[str]:
        return [self.archive_name(c) for c in self.columns]


@dataclass(frozen=True)
class Relation:
    """A one-to-many relation: ``child.foreign_key`` points to ``parent.key``."""

    parent: TableSpec
    child: TableSpec
    foreign_key: str


WORKFLOW = TableSpec(
    name="workflow",
    key="workflow_id",
    time_col="create_time",
    schema=WORKFLOW_SCHEMA,
    required=("workflow_id", "create_time"),
    renames={"tag": "_tag"},
    rounded=("upload_ttl",),
    ledger_name="workflow",
)

RESULT = TableSpec(
    name="task_result",
    key="id",
    time_col="create_time",
    schema=RESULT_SCHEMA,
    required=("id", "create_time"),
    ledger_name="result",
)

FAMILY = Relation(parent=WORKFLOW, child=RESULT, foreign_key="workflow_id_id")
