"""Binary encoding of ids to reduce shuffle size, as the shuffle codec cannot compress hex strings.

Both functions take and return SQL expressions. The encoding is lossless, so ids never collide.
"""

from __future__ import annotations

_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
_UUID_BYTES = 16


def packed(text: str) -> str:
    """Encode a lowercase UUID as 16 bytes. Any other string is padded to more than 16 bytes."""
    return (
        f"if(octet_length({text}) = 36 AND {text} RLIKE '{_UUID}', "
        f"unhex(replace({text}, '-', '')), binary(concat(space({_UUID_BYTES + 1}), {text})))"
    )


def unpacked(value: str) -> str:
    """Decode a value produced by ``packed`` back to the original string."""
    groups = (
        f"substr(lower(hex({value})), {start}, {size})" for start, size in _UUID_GROUPS
    )
    return (
        f"if(octet_length({value}) = {_UUID_BYTES}, concat_ws('-', {', '.join(groups)}), "
        f"string(substr({value}, {_UUID_BYTES + 2})))"
    )
