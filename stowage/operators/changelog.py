"""Change-log semantics, shared by the batch queries and the streaming mirror.

A change log holds one row per change: ``_seq`` (log position, higher is
later for a key), ``_op`` (``+I`` insert, ``-U`` image before an update,
``+U`` image after, ``-D`` delete carrying the last image) and the row
image. Replayed batches repeat whole rows (same ``_seq``); some rows arrive
after later changes of their key. Every reduction here orders by ``_seq``,
never by arrival, so replays and late rows cannot change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.ranking import min_before, with_neighbours
from stowage.sources.archive import latest_per_key

INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"

# Row kinds as named in the change stream, by operation code.
KIND_NAMES = {INSERT: "insert", UPDATE_BEFORE: "update_before", UPDATE_AFTER: "update_after", DELETE: "delete"}

SEQ, OP, TS = "_seq", "_op", "_ts"

# Digest of a change row's image.
IMAGE = "_image"


def kind_of(op_col: str = OP) -> F.Column:
    """The row kind name of an operation code."""
    expr = F.lit(None).cast("string")
    for code, name in reversed(list(KIND_NAMES.items())):
        expr = F.when(F.col(op_col) == F.lit(code), F.lit(name)).otherwise(expr)
    return expr


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Every change but deletes; update-before rows pass."""
    return changes.where(F.col(OP) != F.lit(DELETE))


def after_images(changes: DataFrame) -> DataFrame:
    """Insert and update-after rows: the images a mirror applies."""
    return changes.where(F.col(OP).isin(INSERT, UPDATE_AFTER))


def latest_images(changes: DataFrame, key: str) -> DataFrame:
    """Per key, the insert/update-after row with the highest ``_seq``; deletes never remove a key."""
    return latest_per_key(after_images(changes), key, SEQ)


def latest_change(changes: DataFrame, key: str) -> DataFrame:
    """Per key, its row with the highest ``_seq``, whatever the operation."""
    return latest_per_key(changes, key, SEQ)


def materialize(changes: DataFrame, key: str) -> DataFrame:
    """Current state: per key the highest-``_seq`` row unless it is a delete."""
    return latest_change(changes, key).where(F.col(OP) != F.lit(DELETE))


def deleted_keys(changes: DataFrame, key: str, status_col: str) -> DataFrame:
    """Keys whose last change is a delete: ``key, deleted_at`` and the status of their last image."""
    image_seq = F.when(F.col(OP).isin(INSERT, UPDATE_AFTER), F.col(SEQ))
    last = changes.groupBy(key).agg(
        F.max_by(OP, SEQ).alias("_last_op"), F.max_by(TS, SEQ).alias("deleted_at"), F.max_by(status_col, image_seq).alias(status_col)
    )
    return last.where(F.col("_last_op") == F.lit(DELETE)).drop("_last_op")


def arrival_order() -> F.Column:
    """Arrival position of a stored change row: file path, then row within the file.

    A change log lands as a sequence of files named in order, each written in
    order; the row index restarts in every file, so it orders rows only
    together with the file they came from. File times don't count: a copy of
    the log changes them.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def replay_findings(changes: DataFrame, key: str, position_col: str) -> DataFrame:
    """Replayed and late change rows.

    ``position_col`` is the arrival position (any orderable column, e.g.
    :func:`arrival_order`). ``replayed``: a ``_seq`` stored
    more than once. ``late``: the first copy of a ``_seq`` arrives after a row
    of the same key with a higher ``_seq``. ``copies`` is the stored count.
    Output: ``_seq, finding, <key>, copies``.
    """
    per_seq = changes.groupBy(SEQ).agg(
        F.first(key).alias(key),
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min(position_col).alias("_first_pos"),
    )
    # A _seq is late when some row of its key with a higher _seq arrived earlier:
    # compare with the minimum arrival position over the key's higher _seq values.
    flagged = min_before(per_seq, "_first_pos", SEQ, [key], "_min_pos_after", descending=True)
    late = flagged.where(F.col("_min_pos_after") < F.col("_first_pos")).select(
        SEQ, F.lit("late").alias("finding"), key, "copies"
    )
    replayed = per_seq.where(F.col("copies") > 1).select(SEQ, F.lit("replayed").alias("finding"), key, "copies")
    return replayed.unionByName(late)


# What may follow each operation on a key; the first must be an insert.
_FITS = {INSERT: [UPDATE_BEFORE, DELETE], UPDATE_AFTER: [UPDATE_BEFORE, DELETE], UPDATE_BEFORE: [UPDATE_AFTER], DELETE: [INSERT]}


def image_digests(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Change rows with a digest in place of their image: ``_seq, _op, <key>, _image``.

    Images are equal in all ``columns`` if their digests are: NULLs are equal, NaNs too, and so are both zeros.
    """
    # Adding zero makes a negative zero equal to zero.
    texts = [(F.col(f.name) + 0.0 if f.dataType.typeName() == "double" else F.col(f.name)).cast("string").alias(f.name)
             for f in changes.schema.fields if f.name in columns]
    return changes.select(SEQ, OP, key, F.unhex(F.sha2(F.to_json(F.struct(*texts)), 256)).alias(IMAGE))


def log_gaps(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Signs of lost rows in a change log that holds each ``_seq`` once: :func:`digest_gaps` of its images' ``columns``."""
    return digest_gaps(image_digests(changes, key, columns), key)


def digest_gaps(digests: DataFrame, key: str) -> DataFrame:
    """Signs of lost rows in a change log given as :func:`image_digests`, each ``_seq`` once.

    ``order``: a row that can't follow the one before it of its key. ``image``: an
    update-before or delete row that fits, but has another image than the row
    before. ``open``: an update-before row that ends its key's log.
    Output: ``_seq, finding, <key>, previous_seq``.

    A key with very many changes spreads over many tasks.
    """
    pairs = with_neighbours(digests, SEQ, key, "_before", "_last")
    fits = F.coalesce(F.col("_before")[OP], F.lit(DELETE))
    fits = F.array_contains(F.create_map(*(x for op, after in _FITS.items() for x in (F.lit(op), F.array(*map(F.lit, after)))))[fits], F.col(OP))
    found = F.array(
        F.when(~fits, "order"),
        F.when(fits & F.col(OP).isin(UPDATE_BEFORE, DELETE) & (F.col(IMAGE) != F.col("_before")[IMAGE]), "image"),
        F.when(F.col("_last") & (F.col(OP) == UPDATE_BEFORE), "open"),
    )
    return pairs.select(SEQ, F.explode(F.array_compact(found)).alias("finding"), key, F.col("_before")[SEQ].alias("previous_seq"))


# Operation codes of a before/after change envelope: create, snapshot read, update, delete.
ENVELOPE_OPS = {"c": "create", "r": "read", "u": "update", "d": "delete"}


def envelope_to_changelog(events: DataFrame, seq_col: str, op_col: str = "op", before_col: str = "before",
                          after_col: str = "after", ts_col: str | None = None) -> DataFrame:
    """Flatten before/after change events into kind-tagged change-log rows.

    A create or snapshot read becomes ``+I`` with the after image, an update
    becomes a ``-U`` row (before image) and a ``+U`` row (after image), and a
    delete becomes ``-D`` with the before image. Each event yields an array of
    ``(_op, image)`` structs that is exploded, so the flattening is one
    narrow step. Output: ``_seq, _op, _ts`` (when ``ts_col`` is given) and
    the image's fields.
    """
    before, after, op = F.col(before_col), F.col(after_col), F.col(op_col)

    def pair(code: str, image: F.Column) -> F.Column:
        return F.struct(F.lit(code).alias("_op"), image.alias("_image"))

    rows = F.when(op.isin("c", "r"), F.array(pair(INSERT, after))).when(
        op == "u", F.array(pair(UPDATE_BEFORE, before), pair(UPDATE_AFTER, after))
    ).when(op == "d", F.array(pair(DELETE, before)))
    extra = [F.col(ts_col).alias(TS)] if ts_col else []
    exploded = events.select(F.col(seq_col).alias(SEQ), *extra, F.explode(rows).alias("_row"))
    image_fields = events.schema[after_col].dataType.fieldNames()
    return exploded.select(SEQ, F.col("_row._op").alias(OP), *([TS] if ts_col else []),
                           *[F.col(f"_row._image.{f}").alias(f) for f in image_fields])
