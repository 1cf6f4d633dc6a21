"""Strictly typed accessors for JSON values stored as variants. Arguments and results are SQL strings."""

from __future__ import annotations


def json_type(value: str) -> str:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    return f"""decode(substring_index(schema_of_variant({value}), '<', 1),
        'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object', 'VOID', 'null',
        'number')"""


def json_string(value: str) -> str:
    """Return the value if it is a JSON string, else null. A plain cast would stringify numbers and objects."""
    return f"if(schema_of_variant({value}) = 'STRING', CAST({value} AS string), NULL)"


def json_boolean(value: str) -> str:
    """Return the value if it is a JSON boolean, else null. A plain cast would accept ``"true"`` and ``1``."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"
