"""Lossless schema inference for arbitrary JSON objects.

Inference scans every object, without sampling. The value kinds seen at each path are aggregated
into a table, and a bounded subset of those paths becomes the schema:

- Values of a single kind use the matching type. Integers beyond 64 bits become decimals. Mixed
  integers and floats are widened to double only if a double represents each of them exactly.
- Values of mixed or unknown kinds, and deeply nested values, become variants.
- An object with too many keys becomes a map of variants. For top-level objects and objects already
  stored as structs, the less frequent keys go into an `_other` overflow map instead.
- A line with a value that a variant cannot represent is also preserved verbatim in `_line`. Its
  remaining values still populate their columns.

Column names in a Spark table cannot differ only in case, so the later key gets a numeric suffix.
Typed columns do not distinguish between null and a missing key.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    get,
    inline,
    lit,
    lower,
    map_entries,
    map_filter,
    parse_json,
    row_number,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ironquarry.functions.json_lines import exceeds_variant_limits
from ironquarry.schemas import SchemaMismatchError
from ironquarry.sources.storage import materialize

MAX_COLUMNS = 500
MAX_NESTED_FIELDS = 64
MAX_DEPTH = 6

# Once a schema reaches this total field count, additional objects become maps.
MAX_FIELDS = 2_000

_MAP = MapType(StringType(), VariantType())
_NESTING_KINDS = {"object", "array", "verbatim"}

# Spark types and the value kinds they represent losslessly, narrowest first.
_SCALAR_TYPES = (
    (StringType(), {"string"}),
    (BooleanType(), {"boolean"}),
    (LongType(), {"small", "long"}),
    (DecimalType(38, 0), {"small", "long", "huge"}),
    (DoubleType(), {"small", "float"}),
)


@dataclass
class _Shape:
    """The structure observed at one JSON path, and its existing `stored` type, if any."""

    kinds: set[str] = field(default_factory=set)
    stored: DataType | None = None
    fields: dict[str, "_Shape"] = field(default_factory=dict)
    has_more_keys: bool = False
    element: "_Shape | None" = None


def _is_incomplete() -> Column:
    """Return whether the parsed `object` is missing data from the raw line."""
    return col("abridged").isNotNull() | exceeds_variant_limits(col("line_text"))


def _infer_scalar_type(value: Column) -> Column:
    type_name = schema_of_variant(value)
    magnitude = F.abs(try_variant_get(value, "$", "double"))
    return (
        when(type_name.isin("STRING", "BOOLEAN"), lower(type_name))
        .when(
            type_name == "BIGINT", when(magnitude < 2.0**53, "small").otherwise("long")
        )
        .when(type_name.endswith(",0)") & (magnitude >= 2.0**63), "huge")
        .when(type_name != "VOID", "float")
    )


def _expand_next_level(nodes: DataFrame, descend: bool) -> DataFrame:
    """Convert each (path, value) to (path, kind), adding rows for its children if `descend`."""
    path, value = col("path"), col("value")
    members = col("members")
    elements = col("elements")

    def make_node(node_path: Column, node_value: Column, kind: Column) -> Column:
        return struct(
            node_path.alias("path"),
            node_value.alias("value"),
            kind.cast("string").alias("kind"),
        )

    def make_child(key: Column, child_value: Column) -> Column:
        return make_node(array_append(path, key.cast("string")), child_value, lit(None))

    kind = when(members.isNotNull(), "object").when(elements.isNotNull(), "array")
    kind = coalesce("kind", kind.otherwise(_infer_scalar_type(value)))
    expanded = array(make_node(path, lit(None).cast("variant"), kind))
    if descend:
        member_nodes = transform(
            map_entries(members), lambda entry: make_child(entry.key, entry.value)
        )
        element_nodes = transform(
            elements, lambda element: make_child(lit(None), element)
        )
        expanded = concat(expanded, coalesce(member_nodes, element_nodes, array()))
    container_cols = {
        "members": try_variant_get(value, "$", "map<string, variant>"),
        "elements": try_variant_get(value, "$", "array<variant>"),
    }
    return nodes.withColumns(container_cols).select(inline(expanded))


def _infer_types_by_path(objects: DataFrame) -> DataFrame:
    """Aggregate value kinds and counts by path: a list of keys, with null for array elements."""
    nodes = objects.select(
        array().cast("array<string>").alias("path"),
        col("object").alias("value"),
        when(_is_incomplete(), "verbatim").alias("kind"),
    )
    for depth in range(MAX_DEPTH + 1):
        nodes = _expand_next_level(nodes, descend=depth < MAX_DEPTH)
    paths = nodes.groupBy("path").agg(
        collect_set("kind").alias("kinds"), count("*").alias("n")
    )
    depth = size("path")
    parent = when(depth > 0, to_json(F.slice("path", 1, depth - 1))).otherwise("")
    path_cols = {
        "name": to_json("path"),
        "parent": parent,
        "key": get("path", depth - 1),
    }
    return materialize(paths.withColumns(path_cols).drop("path"), "json-paths")


def _field_types(stored: DataType | None) -> dict[str, DataType]:
    columns = stored if isinstance(stored, StructType) else []
    return {
        _json_key(column): column.dataType
        for column in columns
        if not _json_role(column)
    }


def _collect_child_paths(
    paths: DataFrame, level: dict[str, _Shape], max_keys: int
) -> dict[str, list[Row]]:
    """Collect each path's children: array elements, stored keys, then new keys by frequency.

    The limit allows for a key beyond `max_keys` so the caller can detect overflow.
    """
    stored_paths = [
        name + key
        for name, shape in level.items()
        for key in _field_types(shape.stored)
    ]
    sort_keys = (
        col("key").isNotNull(),
        ~concat("parent", "key").isin(stored_paths),
        desc("n"),
        "key",
    )
    rank = row_number().over(Window.partitionBy("parent").orderBy(*sort_keys))
    ranked = paths.where(col("parent").isin(list(level))).withColumn("rank", rank)
    children = {name: [] for name in level}
    for row in sorted(
        ranked.where(col("rank") <= max_keys + 2).collect(), key=lambda row: row.rank
    ):
        children[row.parent].append(row)
    return children


def _collect_path_tree(paths: DataFrame, stored: StructType) -> _Shape:
    """Build the path tree breadth-first, keeping only keys that fit within the field limits."""
    root = _Shape(stored=ArrayType(stored))
    field_budget = MAX_FIELDS
    level = {"": root}
    for max_keys in [0, MAX_COLUMNS, *[MAX_NESTED_FIELDS] * (MAX_DEPTH - 1)]:
        next_level = {}
        for name, children in _collect_child_paths(paths, level, max_keys).items():
            shape = level[name]
            stored_types = _field_types(shape.stored)
            new_keys = [
                row.key
                for row in children
                if row.key is not None and row.key not in stored_types
            ]
            capacity = max(min(max_keys - len(stored_types), field_budget), 0)
            shape.has_more_keys = len(new_keys) > capacity
            is_struct = isinstance(shape.stored, StructType) or not shape.has_more_keys
            added_keys = new_keys[:capacity] if is_struct else []
            field_budget -= len(added_keys)
            for row in children:
                if row.key is None:
                    child_type = getattr(shape.stored, "elementType", None)
                    shape.element = next_level[row.name] = _Shape(
                        set(row.kinds), child_type
                    )
                elif row.key in stored_types or row.key in added_keys:
                    child_type = stored_types.get(row.key)
                    shape.fields[row.key] = next_level[row.name] = _Shape(
                        set(row.kinds), child_type
                    )
        level = {
            name: shape
            for name, shape in next_level.items()
            if shape.kinds & _NESTING_KINDS
        }
        if not level:
            break
    return root.element or _Shape()


def _json_key(column: StructField) -> str:
    return column.metadata.get("json_key", column.name)


def _json_role(column: StructField) -> str | None:
    return column.metadata.get("json_role")


def _unique_column_name(key: str, columns: list[StructField]) -> str:
    name = key
    suffix = 1
    existing_names = {column.name.lower() for column in columns}
    while not name or name.lower() in existing_names:
        suffix += 1
        name = f"{key}_{suffix}"
    return name


def _add_role_field(
    columns: list[StructField], role: str, kind: DataType
) -> StructType:
    if role in map(_json_role, columns):
        return StructType(columns)
    role_field = StructField(
        _unique_column_name(role, columns), kind, metadata={"json_role": role}
    )
    return StructType([*columns, role_field])


def _extend_struct(stored: StructType, observed: _Shape, json_path: str) -> StructType:
    columns = list(stored)
    index_by_key = {
        _json_key(column): i
        for i, column in enumerate(columns)
        if not _json_role(column)
    }
    for key, shape in sorted(observed.fields.items()):
        data_type = _resolve_type(shape.stored, shape, f"{json_path}.{key}")
        if key in index_by_key:
            existing = columns[index_by_key[key]]
            columns[index_by_key[key]] = StructField(
                existing.name, data_type, metadata=existing.metadata
            )
        else:
            name = _unique_column_name(key, columns)
            metadata = {} if name == key else {"json_key": key}
            columns.append(StructField(name, data_type, metadata=metadata))
    return (
        _add_role_field(columns, "_other", _MAP)
        if observed.has_more_keys
        else StructType(columns)
    )


def _resolve_type(
    stored: DataType | None, observed: _Shape, json_path: str
) -> DataType:
    """Resolve the column type from the `observed` shape and the `stored` type, if any."""
    if stored == VariantType() or not observed.kinds:
        return stored or VariantType()
    if observed.kinds == {"array"} and isinstance(stored, ArrayType | None):
        element_type = _resolve_type(
            stored and stored.elementType,
            observed.element or _Shape(),
            f"{json_path}[]",
        )
        return ArrayType(element_type)
    if observed.kinds == {"object"}:
        if stored == _MAP or (stored is None and not observed.fields):
            return _MAP
        if isinstance(stored, StructType | None):
            return _extend_struct(stored or StructType(), observed, json_path)
    for data_type, supported_kinds in _SCALAR_TYPES:
        if observed.kinds <= supported_kinds and stored in (None, data_type):
            return data_type
    if stored is None:
        return VariantType()
    raise SchemaMismatchError(
        f"{json_path} is {stored.simpleString()}, which cannot hold the new values"
    )


def infer_schema(objects: DataFrame, stored: StructType) -> StructType:
    """Evolve the stored schema to cover any new fields in the output of `storable_objects`."""
    observed = _collect_path_tree(_infer_types_by_path(objects), stored)
    schema = _extend_struct(stored, observed, "$")
    return (
        _add_role_field(list(schema), "_line", StringType())
        if "verbatim" in observed.kinds
        else schema
    )


def _keyed_ddl(kind: DataType) -> str:
    if isinstance(kind, ArrayType):
        return f"array<{_keyed_ddl(kind.elementType)}>"
    if isinstance(kind, StructType):
        keys = (_json_key(column).replace("`", "``") for column in kind)
        fields = (
            f"`{key}`: {_keyed_ddl(column.dataType)}" for key, column in zip(keys, kind)
        )
        return f"struct<{', '.join(fields)}>"
    return kind.simpleString()


def _has_overflow(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return any(
            _json_role(column) or _has_overflow(column.dataType) for column in kind
        )
    return isinstance(kind, ArrayType) and _has_overflow(kind.elementType)


def _cast_members(value: Column, kind: StructType) -> Column:
    """Cast all JSON-keyed fields at once. Fields with a nested `_other` stay variants for now."""
    target_schema = StructType()
    for column in (column for column in kind if not _json_role(column)):
        field_type = (
            VariantType() if _has_overflow(column.dataType) else column.dataType
        )
        target_schema.add(column.name, field_type, metadata=column.metadata)
    return variant_get(value, "$", _keyed_ddl(target_schema)).cast(target_schema)


def _extract_field(
    value: Column, members: Column, kind: StructType, column: StructField
) -> Column:
    if _json_role(column) == "_line":
        return when(_is_incomplete(), col("line_text"))
    if _json_role(column) == "_other":
        return map_filter(
            value.cast(_MAP), lambda key, _: ~key.isin(list(_field_types(kind)))
        )
    member = members[column.name]
    return (
        _with_overflow(member, column.dataType)
        if _has_overflow(column.dataType)
        else member
    )


def _with_overflow(value: Column, kind: DataType) -> Column:
    if isinstance(kind, ArrayType):
        elements = variant_get(value, "$", "array<variant>")
        return transform(
            elements, lambda element: _with_overflow(element, kind.elementType)
        )

    def build_struct(members: Column) -> Column:
        fields = (
            _extract_field(value, members, kind, column).alias(column.name)
            for column in kind
        )
        return when(members.isNotNull(), struct(*fields))

    # Wrap the cast in a single-element array so it is evaluated once instead of once per field.
    return transform(array(_cast_members(value, kind)), build_struct)[0]


def objects_to_rows(objects: DataFrame, schema: StructType) -> DataFrame:
    """Convert the output of `storable_objects` to rows, using a schema from `infer_schema`."""

    def extract_column(column: StructField) -> Column:
        value = _extract_field(col("object"), col("members"), schema, column)
        # Spark cannot convert a variant column with SQL nulls to Arrow, so use JSON null instead.
        is_variant = column.dataType == VariantType()
        return coalesce(value, parse_json(lit("null"))) if is_variant else value

    columns = (extract_column(column).alias(column.name) for column in schema)
    return objects.withColumn("members", _cast_members(col("object"), schema)).select(
        *columns
    )
