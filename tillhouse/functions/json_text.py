"""Extract JSON object members while preserving their original representation.

`from_json` parses numbers as doubles, so the rate 110.0320 would come back as 110.032, and it cannot
distinguish the string "[1]" from the array [1]. Each scalar is therefore encoded as a string with a sentinel before
Spark parses the object: the string `abc` becomes `<sentinel>abc` and a number becomes `110.0320<sentinel>`.
"""

from collections.abc import Collection

from tillhouse.functions.names import text_literal

# The sentinel is identified by its position in a value, so source data may safely contain this character too.
_SENTINEL = "\ufdd0"

_STRING = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_KEYS_AND_PUNCTUATION = rf'(?:[^"\d-]++|"{_STRING}"(?=\s*:))*+'
_NEXT_SCALAR = rf'\G({_KEYS_AND_PUNCTUATION})(?:"({_STRING})"|({_NUMBER})(?!\s*:))'
_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_members(text: str) -> str:
    """Parse an object into entries for this module's other helpers. Yields null unless the text is one JSON object."""
    encoded = f"""regexp_replace({text}, r'{_NEXT_SCALAR}', '$1"$3{_SENTINEL}$2"')"""
    # from_json ignores content after a top-level object. Wrap it in a two-element array to reject trailing content.
    pair = f"from_json('[' || {encoded} || ',{{}}]', 'array<map<string,string>>', {_STRICT_OPTIONS})"
    return f"transform(array({pair}), pair -> CASE WHEN size(pair) = 2 THEN map_entries(pair[0]) END)[0]"


def member_text(parsed: str, key: str) -> str:
    """Extract a member as text: strings unquoted, numbers as originally written, and nested values as JSON."""
    as_text = f"if(startswith(member.value, '{_SENTINEL}'), substring(member.value, 2), {_strip_sentinels('member.value')})"
    return _extract_last_member(parsed, key, as_text)


def member_json(parsed: str, key: str) -> str:
    """Extract a member as JSON text, keeping the quotes around strings."""
    return _extract_last_member(parsed, key, _as_json("member.value"))


def extra_members_json(parsed: str, known_keys: Collection[str]) -> str:
    """Serialize the members not in `known_keys` as a JSON object, or null if there are none."""
    is_extra = (
        f"member.key NOT IN ({', '.join(map(text_literal, known_keys))})"
        if known_keys
        else "true"
    )
    entry_json = f"{_quote_json_string('member.key')} || ':' || coalesce({_as_json('member.value')}, 'null')"
    object_body = f"array_join(transform(filter({parsed}, member -> {is_extra}), member -> {entry_json}), ',')"
    return f"CASE WHEN exists({parsed}, member -> {is_extra}) THEN '{{' || {object_body} || '}}' END"


def _extract_last_member(parsed: str, key: str, value_expr: str) -> str:
    """Evaluate `value_expr` on the member named `key`, using the last occurrence of a duplicate key."""
    matches = f"filter({parsed}, member -> member.key = {text_literal(key)})"
    return f"try_element_at(transform({matches}, member -> {value_expr}), -1)"


def _as_json(value: str) -> str:
    return f"if(startswith({value}, '{_SENTINEL}'), {_quote_json_string(f'substring({value}, 2)')}, {_strip_sentinels(value)})"


def _strip_sentinels(value: str) -> str:
    """Remove the sentinel encoding. Keys, encoded numbers and encoded strings are each matched as whole tokens."""
    pattern = rf'\A({_NUMBER}){_SENTINEL}\z|("{_STRING}":)|"({_NUMBER}){_SENTINEL}"|("){_SENTINEL}({_STRING}")'
    return f"regexp_replace({value}, r'{pattern}', '$1$2$3$4$5')"


def _quote_json_string(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"
