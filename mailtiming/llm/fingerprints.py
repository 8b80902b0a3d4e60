"""Merkle-tree fingerprints of documents.

A text is a tree: sections (separated by an empty line) hold paragraphs
(lines), and paragraphs hold short pieces. Every node's digest covers the nodes
below it, so equal roots mean equal texts, and where roots differ only the
branches with differing digests need a look to find what was edited.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A paragraph's pieces run to the end of a sentence, or for this many
#: characters. Counting starts anew in each sentence, so an edit changes the
#: pieces of its own sentence only.
PIECE_CHARACTERS = 16

_PIECE = rf"([^.!?]{{1,{PIECE_CHARACTERS}}}+[.!?]*+|[.!?]++)"


def _piece_digests(paragraph: Column) -> Column:
    """23-bit digests with the top bit set: always six hexadecimal digits."""
    return F.transform(F.regexp_extract_all(paragraph, F.lit(_PIECE)),
                       lambda piece: (F.xxhash64(piece).bitwiseAND(0x7FFFFF) + 0x800000).cast("int"))


def merkle_tree(text: Column) -> Column:
    """``struct<root, sections: array<struct<digest, paragraphs: array<struct<digest, pieces>>>>>``.

    Digests of paragraphs and above are SHA-256 in hexadecimal. A NULL text is
    an empty one, which has a single empty paragraph.
    """
    def paragraph(line: Column) -> Column:
        return F.struct(F.sha2(line, 256).alias("digest"), _piece_digests(line).alias("pieces"))

    def section(block: Column) -> Column:
        return F.transform(F.split(block, "\n", -1), paragraph)

    def labelled(paragraphs: Column) -> Column:
        return F.struct(_digest_of(paragraphs).alias("digest"), paragraphs.alias("paragraphs"))

    sections = F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section), labelled)
    return F.transform(F.array(sections), lambda s: F.struct(_digest_of(s).alias("root"), s.alias("sections")))[0]


def _digest_of(nodes: Column) -> Column:
    return F.sha2(F.array_join(F.transform(nodes, lambda node: node["digest"]), ","), 256)


def tree_pieces(tree: Column) -> Column:
    """All piece digests of a tree in text order."""
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(s["paragraphs"]["pieces"])))


def fingerprint_text(root: Column, pieces: Column) -> Column:
    """The fingerprint as one string: the root, a colon, six digits for each piece."""
    return F.concat(root, F.lit(":"), F.array_join(F.transform(pieces, lambda piece: F.hex(piece)), ""))


def likeness(root_a: Column, pieces_a: Column, root_b: Column, pieces_b: Column) -> Column:
    """How much two fingerprints share, from 0 to 1.

    Equal roots give 1. Otherwise it is twice the number of distinct pieces in
    common over the distinct pieces of both, and 0 if neither has any.
    """
    held = F.size(F.array_distinct(pieces_a)) + F.size(F.array_distinct(pieces_b))
    common = 2.0 * F.size(F.array_intersect(pieces_a, pieces_b))
    return F.when(root_a == root_b, 1.0).when(held == 0, 0.0).otherwise(common / held)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where ``new`` differs from ``old``: ``array<struct<section, paragraph>>``, counted from 0.

    Sections whose digest also occurs in the old tree are passed over whole;
    in the others, the paragraphs whose digest the old tree lacks are listed.
    """
    old_sections = old["sections"]["digest"]
    old_paragraphs = F.flatten(F.transform(old["sections"], lambda s: s["paragraphs"]["digest"]))

    def changed(section: Column, at: Column) -> Column:
        places = F.transform(section["paragraphs"], lambda p, i: F.struct(
            at.alias("section"), i.alias("paragraph"), F.array_contains(old_paragraphs, p["digest"]).alias("kept")))
        found = F.transform(F.filter(places, lambda p: ~p["kept"]),
                            lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
        return F.when(F.array_contains(old_sections, section["digest"]), F.slice(found, 1, 0)).otherwise(found)

    return F.flatten(F.transform(new["sections"], changed))
