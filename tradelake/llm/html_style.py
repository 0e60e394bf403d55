"""Minimal CSS support for text visibility and layout: a subset of properties, selectors and the cascade.

Supports tag, class, id and attribute selectors with child and descendant combinators. Rules with other
selectors, such as ``a:hover``, and rules that apply only to some screens or to print are ignored. Selectors
are stored in a trie, so an element is tested only against those whose prefix its ancestors have matched.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from tradelake.llm.html_tree import Element

DESCENDANT, CHILD = " ", ">"
# Values of ``media`` that apply to all screens.
SCREEN_MEDIA_QUERIES = ("", "all", "screen", "only screen")

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style)(?:-type)?\s*+:"
    r"\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_SIMPLE_SELECTOR = re.compile(r"[.#][\w-]++|\[[\w-]++(?:=[^\]]*+)?\]")
_COMPOUND_SELECTOR = re.compile(rf"(\*|[\w-]*+)((?:{_SIMPLE_SELECTOR.pattern})*+)")

Style = dict[str, str]
# (important, inline, specificity, source order, value). The greater tuple takes precedence.
_Declaration = tuple[bool, bool, tuple[int, ...], tuple[int, int], str]


@dataclass(eq=False)
class _Selector:
    """Trie node with a selector's declarations. Children are keyed by combinator, simple selector, then compound."""

    declared: dict[str, _Declaration] = field(default_factory=dict)
    longer: dict[str, dict[str, dict[frozenset[str], "_Selector"]]] = field(
        default_factory=dict
    )

    def extended(
        self, combinator: str, simple_selectors: frozenset[str]
    ) -> "_Selector":
        """Get or create the child node for a combinator and a set of simple selectors."""
        index_key = min(simple_selectors - {"*"}, default="*")
        return (
            self.longer.setdefault(combinator, {})
            .setdefault(index_key, {})
            .setdefault(simple_selectors, _Selector())
        )

    def matches(
        self, combinator: str, simple_selectors: set[str]
    ) -> Iterator["_Selector"]:
        """Yield the child nodes whose last compound selector matches an element with these simple selectors."""
        index = self.longer[combinator]
        for key in simple_selectors:
            if key in index:
                yield from (
                    selector
                    for required, selector in index[key].items()
                    if required <= simple_selectors
                )


def _apply_declarations(
    declarations: dict[str, _Declaration],
    block: str,
    specificity: tuple[int, ...] = (),
    rule_index: int = 0,
) -> None:
    """Merge a block into ``declarations`` in place by cascade precedence. Empty specificity means an inline style."""
    for position, (name, value, important) in enumerate(
        _DECLARATION.findall(block.lower())
    ):
        declaration = (
            bool(important),
            not specificity,
            specificity,
            (rule_index, position),
            value,
        )
        declarations[name] = max(declarations.get(name, declaration), declaration)


def _parse_rules(stylesheets: Iterable[Element]) -> Iterator[tuple[str, str]]:
    """Yield (selector, declaration block) pairs for the rules that apply to all screens."""
    for stylesheet in stylesheets:
        if (
            stylesheet.attributes.get("media", "").strip().lower()
            not in SCREEN_MEDIA_QUERIES
        ):
            continue
        stack = []
        tokens = re.split(r"([{}])", _COMMENT.sub("", "".join(stylesheet.children)))
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                prelude, applies = (
                    text.rpartition(";")[2].strip(),
                    not stack or stack[-1][2],
                )
                keyword, _, media = prelude.lower().partition(" ")
                stack.append(
                    (
                        prelude,
                        applies,
                        applies
                        and keyword == "@media"
                        and media.strip() in SCREEN_MEDIA_QUERIES,
                    )
                )
            elif stack:
                prelude, applies, _ = stack.pop()
                if applies and _DECLARATION.search(text.lower()):
                    yield from ((selector, text) for selector in prelude.split(","))


def _parse_selector(selector: str) -> list[tuple[str, frozenset[str]]]:
    """Parse a selector into (preceding combinator, simple selectors) steps. Return an empty list if unsupported."""
    steps = []
    for segment_index, segment in enumerate(
        selector.replace('"', "").replace("'", "").split(CHILD)
    ):
        compounds = [_COMPOUND_SELECTOR.fullmatch(token) for token in segment.split()]
        if not compounds or not all(compounds):
            return []
        for position, compound in enumerate(compounds):
            simple_selectors = frozenset(
                [compound[1].lower() or "*", *_SIMPLE_SELECTOR.findall(compound[2])]
            )
            steps.append(
                (
                    CHILD if segment_index and not position else DESCENDANT,
                    simple_selectors,
                )
            )
    return steps


def _get_simple_selectors(element: Element) -> set[str]:
    """Return all supported simple selectors that match the element."""
    simple_selectors = {"*", element.tag}
    for name, value in element.attributes.items():
        simple_selectors.update((f"[{name}]", f"[{name}={value}]"))
        if name == "class":
            simple_selectors.update(f".{class_name}" for class_name in value.split())
        elif name == "id":
            simple_selectors.add(f"#{value}")
    return simple_selectors


@dataclass(frozen=True)
class Cascade:
    """Cascade state for an element: the selector prefixes matched by its ancestors and by its parent."""

    ancestors: frozenset[_Selector] = frozenset()
    parents: frozenset[_Selector] = frozenset()

    @classmethod
    def of(cls, stylesheets: Iterable[Element]) -> "Cascade":
        """Build the initial cascade for a page's body from its ``style`` elements."""
        root = _Selector()
        for rule_index, (selector_text, block) in enumerate(_parse_rules(stylesheets)):
            selector, selector_types = root, []
            for combinator, simple_selectors in _parse_selector(selector_text):
                selector = selector.extended(combinator, simple_selectors)
                selector_types += [
                    token[0] for token in simple_selectors if token != "*"
                ]
            n_ids, n_classes = selector_types.count("#"), selector_types.count(
                "."
            ) + selector_types.count("[")
            _apply_declarations(
                selector.declared,
                block,
                (n_ids, n_classes, len(selector_types) - n_ids - n_classes),
                rule_index,
            )
        return cls(frozenset([root] if root.longer else []))

    def enter(self, element: Element) -> tuple[Style, "Cascade"]:
        """Return the element's own style and the cascade for its children."""
        attributes, declarations, child_cascade = element.attributes, {}, self
        if self.ancestors:
            simple_selectors = _get_simple_selectors(element)
            prefixes = (DESCENDANT, self.ancestors), (CHILD, self.parents)
            matches = [
                match
                for combinator, nodes in prefixes
                for node in nodes
                for match in node.matches(combinator, simple_selectors)
            ]
            if matches or self.parents:
                declarations = dict(
                    sorted(
                        entry
                        for selector in matches
                        for entry in selector.declared.items()
                    )
                )
                new_ancestors = {
                    selector for selector in matches if DESCENDANT in selector.longer
                } - self.ancestors
                parents = frozenset(
                    selector for selector in matches if CHILD in selector.longer
                )
                child_cascade = Cascade(
                    self.ancestors | new_ancestors if new_ancestors else self.ancestors,
                    parents,
                )
        if "style" in attributes:
            _apply_declarations(declarations, attributes["style"])
        style = {name: declaration[-1] for name, declaration in declarations.items()}
        if (
            "hidden" in attributes
            or element.tag == "dialog"
            and "open" not in attributes
        ):
            style.setdefault("display", "none")
        return style, child_cascade
