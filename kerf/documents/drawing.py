"""Column expressions that build PDF drawing commands. Units are points; the origin is the lower left."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLACK = "0 0 0"
WHITE = "1 1 1"
NAVY = "0.05 0.2 0.38"
GREY = "0.78 0.78 0.78"
BLUE = "0.12 0.47 0.71"
ORANGE = "0.9 0.5 0.05"
GREEN = "0.1 0.55 0.3"
RED = "0.8 0.2 0.2"

# A deliberately high estimate of the mean character width, as a fraction of the font size.
CHARACTER_WIDTH = 0.58
# Characters that are likely to be rendered as their code point, and so need more space.
NON_LATIN1_PATTERN = r"[^\x00-\xFF\p{Mn}]"

Value = Column | float | str


def command(*tokens: Value) -> Column:
    """Join operands and operators. Numbers are truncated to integers, which are also fast to format."""
    return F.concat_ws(
        " ",
        *(
            F.lit(token) if isinstance(token, str) else _format_int(token)
            for token in tokens
        ),
    )


def text(
    value: Column | str,
    x: Value,
    y: Value,
    size: float = 8,
    width: float = 520,
    colour: str = BLACK,
    bold: bool = False,
) -> Column:
    """Draw a line of text, condensed rather than truncated to fit `width`. Null renders as empty."""
    content = F.coalesce(F.lit(value).cast("string"), F.lit(""))
    max_chars = width / size / CHARACTER_WIDTH
    rendered_length = F.length(
        F.regexp_replace(content, NON_LATIN1_PATTERN, "<U+0000>")
    )
    scale = F.ceil(100 * max_chars / F.greatest(rendered_length, F.lit(max_chars)))
    for special_char in "\\()":
        content = F.replace(content, F.lit(special_char), F.lit("\\" + special_char))
    font = f"/{'Bold' if bold else 'Plain'} {size} Tf"
    prefix = command(f"BT {font} {colour} rg", scale, "Tz", x, y, "Td (")
    return F.concat(prefix, content, F.lit(") Tj ET"))


def line(
    *points: tuple[Value, Value], colour: str = GREY, dashed: bool = False
) -> Column:
    """Draw a thin line through two or more points."""
    first, *rest = points
    style = f"{colour} RG 0.4 w [{'2 2' if dashed else ''}] 0 d"
    return command(
        style, *first, "m", *(token for point in rest for token in (*point, "l")), "S"
    )


def box(x: Value, y: Value, width: float, height: float, colour: str) -> Column:
    """Draw a filled rectangle."""
    return command(f"{colour} rg", x, y, f"{width} {height} re f")


def concat_commands(*commands: Column) -> Column:
    """Concatenate commands or arrays of commands, skipping nulls."""
    return F.concat_ws("\n", *commands)


def _format_int(number: Column | float) -> Column:
    return F.lit(number).cast("int").cast("string")
