"""Words that are one edit apart, found by walking a trie that is stored as tables of edges.

Every word starts at a root as the state ``(word, position, node, edits)``. One join per level moves all states down
the edges of their nodes, and a state that reaches a leaf with exactly one edit has found a neighbour.

These keep the levels few and the frontier narrow, and none of them loses a neighbour:

* Words are also stored backwards, so no edit need be spent in the half that comes first (Mihov and Schulz, 2004).
  Each length and first half thus has a small trie of its own, and there is no bushy top to cross.
* A word looks for replacements among words of its length, and for deletions among the next shorter ones. An insertion
  is a deletion seen from the other side.
* An edge holds all letters up to the next fork, so the number of levels does not follow the length of the words.
* An edge has a 64-bit filter of the endings below it, and an edit is not spent on one that lacks the word's ending.
* A long word with many variants forks at every letter. Deep levels therefore pass all forks along one word at once, so
  their expected number grows only with the logarithm of the words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from racetrace.functions.expressions import alias_exprs
from racetrace.llm.frames import stored

# A node is named by the letters that lead to it, and by the length and the direction of the words below it.
_NODE_KEYS = ["node", "size", "backwards"]
_STATE_COLUMNS = ["word", "position", *_NODE_KEYS, "edits"]

# 1 in the trie of the shorter words, where an edit skips a letter, and 0 where it replaces one.
_LENGTH_DIFF_EXPR = "(length(word) - size)"
_SUFFIX_EXPR = "substr(word, position + 1)"

# Ordinary vocabularies end within so many forks. Shortcuts find the same neighbours, but cost another join per level.
_LEVELS_WITHOUT_SHORTCUTS = 8


def find_one_edit_neighbours(words: DataFrame) -> DataFrame:
    """Each ``word`` with every ``neighbour`` that differs by one inserted, deleted or replaced code point.

    ``words`` holds each word once, and none that is null or empty. Both orders of a pair are returned. A word has at
    most twice its length times the size of the alphabet neighbours, however many words there are.
    """
    states, found = _build_initial_states(words), []
    while not found or not states.isEmpty():
        edges = (
            _build_next_edges(states)
            if len(found) < _LEVELS_WITHOUT_SHORTCUTS
            else _build_shortcut_edges(states)
        )
        moved = stored(_advance_states(states, stored(edges, "edges")), "frontier")
        found.append(moved.where("is_leaf"))
        states = moved.where("NOT is_leaf").select(*_STATE_COLUMNS)

    word, neighbour = (
        f"if(backwards, reverse({name}), {name})" for name in ("word", "node")
    )
    pairs = reduce(DataFrame.union, found).select(*alias_exprs(a=word, b=neighbour))
    once = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    return once.selectExpr("stack(2, a, b, b, a) AS (word, neighbour)")


def _build_initial_states(words: DataFrame) -> DataFrame:
    return (
        words.selectExpr(
            "stack(2, false, word, true, reverse(word)) AS (backwards, word)"
        )
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .select(
            "*",
            *alias_exprs(
                position="int(size DIV 2)", node="left(word, position)", edits="0"
            ),
        )
    )


def _get_node_suffixes(states: DataFrame) -> DataFrame:
    """The ``rest`` of each node's words: those that have reached it unedited in their own trie."""
    return states.where(f"edits = 0 AND {_LENGTH_DIFF_EXPR} = 0").select(
        *_NODE_KEYS, *alias_exprs(rest=_SUFFIX_EXPR)
    )


def _build_next_edges(states: DataFrame) -> DataFrame:
    """The next level of the edge table: a ``label`` per node and ``letter``, and whether it ends a word.

    What the smallest and the largest word of a branch share, all share.
    """
    label = f"if(low = high, low, left(low, {_common_prefix_length('low', 'high')}))"
    return (
        _get_node_suffixes(states)
        .groupBy(*_NODE_KEYS, *alias_exprs(letter="ascii(rest)"))
        .agg(
            *alias_exprs(
                low="min(rest)",
                high="max(rest)",
                endings=f"bit_or({_hash_bitmask('substr(rest, 2)')})",
            )
        )
        .select(
            *_NODE_KEYS,
            "letter",
            "endings",
            *alias_exprs(is_leaf="low = high", label=label),
        )
    )


def _build_shortcut_edges(states: DataFrame) -> DataFrame:
    """Like :func:`_next_edges`, with edges to the end of one word per branch, its spine, and to every fork on the way.

    ``onward`` is the letter with which the spine goes on from a fork. The spine is chosen by hash, so a subtree with
    most of the branch's words probably holds it, and those that hang off it are smaller.
    """
    words = _get_node_suffixes(states).select("*", *alias_exprs(letter="ascii(rest)"))
    branch = [*_NODE_KEYS, "letter"]
    spines = stored(
        words.groupBy(*branch).agg(*alias_exprs(spine="min_by(rest, xxhash64(rest))")),
        "spines",
    )
    label = f"if(rest = spine, spine, left(spine, {_common_prefix_length('rest', 'spine')}))"
    onward = "ascii(substr(spine, length(label) + 1))"
    return (
        words.join(spines.hint("merge"), branch)
        .select("*", *alias_exprs(is_leaf="rest = spine", label=label))
        .groupBy(*branch, "is_leaf", "label", *alias_exprs(onward=onward))
        .agg(*alias_exprs(endings=f"bit_or({_hash_bitmask('substr(rest, 2)')})"))
    )


def _advance_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states after one more edge. Of those at a leaf, only the ones with exactly one edit stay."""
    # A state meets all edges of its node, so whole numbers alone decide which are worth a closer look.
    looking_ahead = alias_exprs(
        rest=_SUFFIX_EXPR,
        skipped=_LENGTH_DIFF_EXPR,
        own="ascii(rest)",
        following="ascii(substr(rest, 2))",
        ending=f"if(edits = 0, {_hash_bitmask('substr(rest, 2 + skipped)')}, 0)",
    )
    # Of two words that differ in a letter at a fork, only the one with the smaller letter needs to find the other.
    may_turn_off = (
        "if(skipped = 0, letter > own, letter = following) AND endings & ending != 0"
    )
    agreed = f"if(letter = own, {_common_prefix_length('left(rest, length(label))', 'label')}, 0)"
    # A word that goes on along a spine need not stop at a fork of its own trie: those that leave there find it.
    stops_here = (
        "is_leaf OR skipped = 1 OR ascii(substr(rest, length(label) + 1)) != onward"
    )
    return (
        states.select("*", *looking_ahead)
        .join(edges.hint("merge"), _NODE_KEYS)
        .where(f"letter = own OR {may_turn_off}")
        .where("edits = 0 OR startswith(rest, label)")
        .where(stops_here if "onward" in edges.columns else "true")
        # A generator keeps the search for the first difference from being repeated in the join.
        .selectExpr(
            "*",
            f"explode(array(if(startswith(rest, label), NULL, {agreed}))) AS agreed",
        )
        .where(
            "agreed IS NULL OR startswith(substr(rest, agreed + 2), substr(label, agreed + 2 - skipped))"
        )
        .selectExpr(
            "word",
            "position + length(label) + if(agreed IS NULL, 0, skipped) AS position",
            "node || label AS node",
            "size",
            "backwards",
            "edits + int(agreed IS NOT NULL) AS edits",
            "is_leaf",
        )
        .where("NOT is_leaf OR edits + length(word) - position = 1")
    )


def _hash_bitmask(text: str) -> str:
    return f"shiftleft(1L, hash({text}) & 63)"


def _common_prefix_length(a: str, b: str) -> str:
    """SQL for the number of letters with which two different texts of one length both begin, by binary search."""
    further = "found + shiftleft(1, bit)"
    step = f"if(left({a}, {further}) = left({b}, {further}), {further}, found)"
    return f"aggregate(sequence(length(bin(length({b}))) - 1, 0, -1), 0, (found, bit) -> {step})"
