"""SPDX licence expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Sequence

# Licence restrictiveness from 0 to 1, by label prefix. The first match wins.
RESTRICTION_SCORES = (
    (r"cc0|unlicense|0bsd|public-domain", 0.1),
    (r"cc-by-n[cd]|busl|sspl", 0.9),
    (r"lgpl|mpl|epl|cddl|cc-by-sa", 0.5),
    (r"mit|apache|bsd|isc|zlib|bsl|cc-by", 0.25),
    (r"gpl|agpl|gfdl|eupl", 0.75),
)
# Unlisted licences grant no known permissions, so they get the maximum score.
UNKNOWN_RESTRICTION = 1.0
# A WITH exception lowers the score from strong to weak copyleft.
_RESTRICTION_WITH_EXCEPTION = {0.75: 0.5}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


def get_license_label(identifier: str) -> str:
    """Normalize a lowercase SPDX identifier to a label, e.g. ``gpl-3.0-or-later`` to ``gpl-3``."""
    label = re.sub(r"(\.0)?(\+|-only|-or-later)?$", "", identifier)
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc") else label


def get_restriction_score(label: str) -> float:
    """Return the restriction score for a licence label."""
    scores = (
        score
        for prefix, score in RESTRICTION_SCORES
        if re.match(f"({prefix})(-|$)", label)
    )
    return next(scores, UNKNOWN_RESTRICTION)


def parse_expression(text: str, pos: int = 0) -> list[str] | None:
    """Parse ``text[pos:]`` into postfix tokens (shunting-yard algorithm), or None if malformed.

    The text must be lowercase. Parsing stops at the end of the line or before the first token
    that cannot continue the expression, such as a comment terminator.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, pos):
        token, pos = match[1], match.end()
        if expects_operand:
            if (
                token == ")"
                or token in _PRECEDENCE
                or (token, operator_stack[-1:]) == ("(", ["with"])
            ):
                return None
            expects_operand = token == "("
            depth += expects_operand
            (operator_stack if expects_operand else output).append(token)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]


def evaluate_expression(postfix: Sequence[str]) -> tuple[float, list[str]]:
    """Return an expression's restriction score and sorted licence labels, excluding exceptions.

    OR takes the lower score because the user may choose; AND takes the higher because both apply.
    """
    scores, labels = [], []
    for token in postfix:
        if token not in _PRECEDENCE:
            labels.append(get_license_label(token))
            scores.append(get_restriction_score(labels[-1]))
            continue
        right, left = scores.pop(), scores.pop()
        if token == "with":
            labels.pop()
            scores.append(_RESTRICTION_WITH_EXCEPTION.get(left, left))
        else:
            scores.append(min(left, right) if token == "or" else max(left, right))
    return scores[0], sorted(set(labels))
