"""Lake metadata: schemas, and the original partition values for surrogate directory names."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.storage import Folder

# The directory name Spark uses for a null partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# File systems limit a directory name to 255 bytes, including the column name prefix. Spark
# percent-encodes each character matching `_ESCAPED_CHARS_PATTERN` as three bytes.
_MAX_PARTITION_VALUE_LENGTH = 220
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_RESERVED_VALUE_PATTERN = rf"\x00|^({HIVE_DEFAULT_PARTITION}|~[0-9a-f]{{64}})$"


def needs_surrogate(column: Column) -> Column:
    """Check whether a partition value is an invalid or reserved directory name."""
    byte_length = F.octet_length(column)
    escaped_length = byte_length + 2 * F.regexp_count(
        column, F.lit(_ESCAPED_CHARS_PATTERN)
    )
    is_invalid = column.rlike(_RESERVED_VALUE_PATTERN) | (
        escaped_length > _MAX_PARTITION_VALUE_LENGTH
    )
    return F.when(byte_length >= len(HIVE_DEFAULT_PARTITION), is_invalid).otherwise(
        column.contains("\0")
    )


def encode_partition_value(column: Column) -> Column:
    """Replace partition values that cannot be used as directory names with a SHA-256 surrogate."""
    return F.when(
        needs_surrogate(column), F.concat(F.lit("~"), F.sha2(column, 256))
    ).otherwise(column)


def folder_value(value: object) -> object:
    """Encode a Python value as `encode_partition_value` does. Non-strings are returned as is."""
    if isinstance(value, str):
        escaped_length = len(value.encode()) + 2 * len(
            re.findall(_ESCAPED_CHARS_PATTERN, value)
        )
        if (
            re.search(_RESERVED_VALUE_PATTERN, value)
            or escaped_length > _MAX_PARTITION_VALUE_LENGTH
        ):
            return f"~{_digest(value)}"
    return value


class LakeMetadata:
    """Immutable, content-addressed metadata files in a lake's `_notes` directory."""

    def __init__(self, root: Folder):
        self._folder = root.child("_notes")

    def add_schema(self, schema: StructType) -> None:
        """Record a schema used by some of the lake's data files."""
        schema = schema.toNullable()
        self._add(
            f"schema-{len(schema):04}-{_digest(schema.simpleString())}",
            schema.jsonValue(),
        )

    def schema(self) -> StructType | None:
        """Merge the recorded schemas, widest first. Return None if no columns are recorded."""
        fields = {}
        for name in reversed(self._names("schema-")):
            for field in StructType.fromJson(self._folder.read_json(name)):
                fields.setdefault(field.name, field)
        return StructType(list(fields.values())) if fields else None

    def add_texts(self, partition_values: Iterable[str]) -> None:
        """Record partition values that need a surrogate."""
        for value in partition_values:
            self._add(f"~{_digest(value)}", value)

    def texts(self) -> dict[str, str]:
        """Return a mapping from each surrogate to its original partition value."""
        return {name: self._folder.read_json(name) for name in self._names("~")}

    def _add(self, name: str, content: object) -> None:
        if not self._folder.has(name):
            self._folder.write_json(name, content)

    def _names(self, prefix: str) -> list[str]:
        return [name for name in self._folder.names() if name.startswith(prefix)]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
