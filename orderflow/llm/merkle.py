"""Document fingerprints: a Merkle tree over sections, paragraphs and blocks of text."""

from pyspark.sql import Column, functions as F

#: A leaf ends behind the first word from its eighth character on that ends in a vowel, after 64 characters, or with its
#: paragraph. As the text decides where leaves end, one inserted letter changes a few leaves, not all that follow.
LEAF = r"(?s).{8,64}?(?<=[aeiouyAEIOUYáéíóúàèäöü][ \t])|.{1,64}"


def _each(items: Column, name: str) -> Column:
    """Nodes with the hash over ``items``' own hashes."""
    return F.transform(items, lambda below: F.struct(
        F.xxhash64(F.transform(below, lambda node: node["hash"])).alias("hash"), below.alias(name)))


def merkle_tree(text: Column) -> Column:
    """``struct<root, sections: array<struct<hash, paragraphs: array<struct<hash, blocks: array<bigint>>>>>>``.

    A section ends with a blank line, a paragraph with its line.  Every character
    is part of one block, so equal roots (SHA-256, hexadecimal) mean equal texts.
    NULL counts as empty.
    """
    sections = F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)(?=[^\n])")
    blocks = F.transform(sections, lambda s: F.transform(F.split(s, r"(?<=\n)"), lambda p: F.transform(
        F.regexp_extract_all(p, F.lit(LEAF), F.lit(0)), lambda b: F.xxhash64(b))))
    paragraphs = F.transform(blocks, lambda s: F.transform(s, lambda p: F.struct(
        F.xxhash64(p).alias("hash"), p.alias("blocks"))))
    tree = F.transform(F.array(_each(paragraphs, "paragraphs")), lambda nodes: F.struct(
        F.sha2(F.array_join(F.transform(nodes, lambda s: s["hash"].cast("string")), " "), 256).alias("root"),
        nodes.alias("sections")))
    return tree[0]


def leaves(tree: Column) -> Column:
    """Hashes of all blocks, in order."""
    return F.flatten(F.flatten(F.transform(
        tree["sections"], lambda s: F.transform(s["paragraphs"], lambda p: p["blocks"]))))


def likeness(tree: Column, other: Column) -> Column:
    """1 for equal roots, else twice the different blocks that both have over those that each has; NULL for a NULL tree."""
    own, others = leaves(tree), leaves(other)
    both = F.size(F.array_intersect(own, others))
    either = F.size(F.array_distinct(own)) + F.size(F.array_distinct(others))
    return (F.when(tree.isNull() | other.isNull(), F.lit(None))
            .when(tree["root"] == other["root"], F.lit(1.0)).otherwise(2.0 * both / either))


def differing_paragraphs(tree: Column, other: Column) -> Column:
    """``(section, paragraph)``, from 0, of the paragraphs that differ, looking only below sections that do.

    Branches are compared place by place; one that only one text has differs.
    """
    either = lambda a, b: F.sequence(F.lit(0), F.greatest(F.size(a), F.size(b)) - 1)
    differs = lambda a, b, i: ~F.get(a, i)["hash"].eqNullSafe(F.get(b, i)["hash"])
    a, b = tree["sections"], other["sections"]
    below = lambda nodes, i: F.coalesce(F.get(nodes, i)["paragraphs"], F.slice(F.coalesce(
        F.get(a, i)["paragraphs"], F.get(b, i)["paragraphs"]), 1, 0))
    return F.flatten(F.transform(F.filter(either(a, b), lambda i: differs(a, b, i)), lambda i: F.transform(
        F.filter(either(below(a, i), below(b, i)), lambda j: differs(below(a, i), below(b, i), j)),
        lambda j: F.struct(i.alias("section"), j.alias("paragraph")))))
