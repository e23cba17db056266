"""SQL macros for strings and arrays, used by the operators that run entirely in the JVM."""

from roaslake.functions.sql import literal

ASCII_WHITESPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{ASCII_WHITESPACE}]+"


def let(body: str, **bindings: str) -> str:
    """Bind each expression to its keyword within ``body``, evaluating each once and in order.

    A column alias is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def struct_expr(**fields: str) -> str:
    """Build a struct with one field per keyword."""
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def regex_matches(text: str, pattern: str) -> str:
    """Extract all leftmost non-overlapping matches of a pattern. Null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), {literal(pattern)}, 0)"


def split_words(text: str) -> str:
    """Split text into words on ASCII whitespace."""
    return regex_matches(text, WORD_PATTERN)


def index_range(start: str, stop: str) -> str:
    """Return the integers in ``[start, stop)``, or an empty array if ``stop <= start``."""
    return f"if({start} < {stop}, sequence({start}, {stop} - 1), array())"


def prefix_scan(values: str, op_template: str) -> str:
    """Compute an inclusive prefix scan of an array with an associative operation like ``{} + {}``.

    Each pass doubles the range that an element covers (Hillis-Steele scan). Appending to an array
    one element at a time would take quadratic time.
    """
    step = op_template.format("totals[at - stride]", "total")
    passes = index_range("0", "int(ceil(log2(size(terms) + 1)))")
    return let(
        f"""aggregate(
            transform({passes}, power -> shiftleft(1, power)),
            terms,
            (totals, stride) -> transform(totals, (total, at) -> if(at < stride, total, {step}))
        )""",
        terms=values,
    )
