"""Dependency ordering, argument validation and canonical JSON serialisation for a message's tool calls."""

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import Any

Schemas = Mapping[str, Mapping[str, Any]]

# Maps JSON Schema type names to the Python types of parsed values.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Per type, the keywords for the lower and upper bounds on a value or its length.
_BOUND_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_KEYWORDS = {
    "type",
    "enum",
    "properties",
    "required",
    "additionalProperties",
    "items",
}.union(*_BOUND_KEYWORDS.values())
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples"}
_MAX_DEPTH = 100


def canonical_json(value: Any) -> str:
    """Serialise `value` as JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Mapping[str, Any] | bool) -> None:
    """Raise `ValueError` if the JSON Schema uses a keyword that `find_violations` does not enforce."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def find_violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each schema violation in `value` as its JSON path and the failing keyword."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} unexpected",)
        return
    type_names = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([type_names] if isinstance(type_names, str) else type_names)
    ):
        yield f"{path} type"
    options = schema.get("enum", [value])
    if not any(
        value == option and isinstance(value, bool) == isinstance(option, bool)
        for option in options
    ):
        yield f"{path} enum"
    if type(value) in _BOUND_KEYWORDS:
        min_keyword, max_keyword = _BOUND_KEYWORDS[type(value)]
        actual = len(value) if isinstance(value, str | list) else value
        if actual < schema.get(min_keyword, actual):
            yield f"{path} {min_keyword}"
        if actual > schema.get(max_keyword, actual):
            yield f"{path} {max_keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from find_violations(value[name], subschema, f"{path}.{name}")


def prepare_calls(calls: list[dict | None], schemas: Schemas) -> list[dict]:
    """Return a message's calls in topological order, with canonical `arguments` and validation errors in `problems`."""
    normalised_calls = [
        call | {"depends_on": sorted(set(call.get("depends_on") or ()) - {None})}
        for call in calls
        if call is not None
    ]
    ordered_indices = _topological_order(normalised_calls)
    blocked_indices = sorted(set(range(len(normalised_calls))) - set(ordered_indices))
    return [
        *(
            _validate_call(normalised_calls[index], schemas, [])
            for index in ordered_indices
        ),
        *(
            _validate_call(normalised_calls[index], schemas, ["dependency_cycle"])
            for index in blocked_indices
        ),
    ]


def _topological_order(calls: list[dict]) -> list[int]:
    """Sort call indices with Kahn's algorithm, breaking ties by input order. Omit calls in or downstream of a cycle."""
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    in_degree = [0] * len(calls)
    dependants = defaultdict(list)
    for index, call in enumerate(calls):
        for dependency_id in index_by_id.keys() & call["depends_on"]:
            in_degree[index] += 1
            dependants[index_by_id[dependency_id]].append(index)
    ready = [index for index, count in enumerate(in_degree) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependants[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return order


def _validate_call(call: dict, schemas: Schemas, errors: list[str]) -> dict:
    if call["name"] not in schemas:
        errors.append("unknown_tool")
    try:
        arguments = _parse_strict_json(call["arguments"] or "{}")
        errors += (
            f"invalid_argument {violation}"
            for violation in find_violations(arguments, schemas.get(call["name"], True))
        )
    except (ValueError, RecursionError):
        arguments = call["arguments"]
        errors.append("malformed_arguments")
    return call | {"arguments": canonical_json(arguments), "problems": errors}


def _parse_strict_json(text: str) -> Any:
    """Parse strict JSON, normalising 1.0 and 1e0 to the integer 1. Raise if the value has no canonical UTF-8 form."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    def is_within_depth(value: Any, max_depth: int) -> bool:
        children = (
            value.values()
            if isinstance(value, dict)
            else value if isinstance(value, list) else ()
        )
        return max_depth > 0 and all(
            is_within_depth(child, max_depth - 1) for child in children
        )

    parsed = json.loads(text, parse_float=parse_number)
    if not is_within_depth(parsed, _MAX_DEPTH):
        raise ValueError("nested too deeply")
    canonical_json(parsed).encode()
    return parsed
