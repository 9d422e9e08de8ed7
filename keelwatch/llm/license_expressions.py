"""Evaluate SPDX license expressions to score the risk of training on a text, from 0 to 1."""

import re
from typing import NamedTuple

# Risk score per license family. Higher scores mean more restrictions on reuse.
LICENSE_RISKS = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "apache": 0.1,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.4,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "unknown": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nd": 0.85,
    "cc-by-nc": 0.9,
    "reserved": 1.0,
}
# Identifiers that don't start with the name of their family.
_FAMILY_ALIASES = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
# Standard exceptions (identifiers containing "exception") grant extra permissions and lower the
# risk. Any other WITH operand is treated as unknown.
_EXCEPTION_RISK_FACTOR = 0.75

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.:+-]*)")


class Expression(NamedTuple):
    """An evaluated expression's risk score, license families and end offset in the text."""

    risk: float
    families: set[str]
    end: int


def get_license_family(identifier: str) -> str:
    """Map a lowercase identifier like ``cc-by-nc-sa-4.0`` to its family by longest prefix match."""
    parts = identifier.rstrip("+.:-").split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    names = (_FAMILY_ALIASES.get(prefix, prefix) for prefix in prefixes)
    return next((name for name in names if name in LICENSE_RISKS), "unknown")


def evaluate(text: str, start: int = 0) -> Expression:
    """Evaluate the lowercase expression at ``start`` using the shunting-yard algorithm.

    ``with`` has the highest precedence. ``and`` requires both licenses, so it takes the higher
    risk; ``or`` allows either, so it takes the lower. Parsing stops at the end of the line or the
    first unexpected token. An incomplete expression gets the maximum risk of its licenses and the
    ``unknown`` family.
    """
    risks: list[float] = []
    operators: list[str] = []
    families: set[str] = set()

    def apply_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE[operators[-1]] >= min_precedence:
            risks.append(
                (max if operators.pop() == "and" else min)(risks.pop(), risks.pop())
            )

    end, depth, expects_operand = start, 0, True
    while match := _TOKEN.match(text, end):
        token = match[1]
        if expects_operand == (token in ("and", "or", "with", ")")):
            break
        is_with_operand = operators[-1:] == ["with"]
        if token == "(" and not is_with_operand:
            operators.append(token)
            depth += 1
        elif token == ")" and depth:
            apply_operators(_PRECEDENCE["or"])
            operators.pop()
            depth -= 1
        elif token in ("(", ")"):
            break
        elif token in _PRECEDENCE:
            apply_operators(_PRECEDENCE[token])
            operators.append(token)
        elif is_with_operand:
            operators.pop()
            reduced_risk = risks[-1] * _EXCEPTION_RISK_FACTOR
            unknown_risk = max(risks[-1], LICENSE_RISKS["unknown"])
            risks[-1] = reduced_risk if "exception" in token else unknown_risk
        else:
            families.add(family := get_license_family(token))
            risks.append(LICENSE_RISKS[family])
        end = match.end()
        expects_operand = token in _PRECEDENCE
    if expects_operand or depth:
        families.add("unknown")
        return Expression(
            max(LICENSE_RISKS[family] for family in families), families, end
        )
    apply_operators(_PRECEDENCE["or"])
    return Expression(risks[0], families, end)
