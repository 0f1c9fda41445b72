"""Per-host trees of path templates, learned from labelled URLs.

Numbers and hashes in a path are first normalised to ``{n}``. The trees for all hosts are then built
together, one level at a time. Under each node, segments that are rare or have the same bad-page
rate as their siblings share the wildcard branch ``*``; the rest are merged where their rates do not
differ significantly. Merged branches share a subtree. The tree is stored as DataFrames and every
step uses counts per distinct normalised path, so it scales to any number of pages per host.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfpulse.frames import aggregate, with_columns, project, union_sources
from shelfpulse.functions.sql import case_when, double, let, record, substitute, text
from shelfpulse.llm.distributed import stage_with_metrics, skew_join
from shelfpulse.sizing import join_group_aggregates
from shelfpulse.workspace import stage

# End-of-path sentinel; a URL path never contains '#'.
END = "#"
# UUIDs, hexadecimal hashes and numbers.
_VARIABLE = (
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
    r"|\b(?=[a-fA-F]*+\d)\p{XDigit}{8,}+\b"
    r"|\d++"
)
# Siblings are bucketed by bad-page rate in steps of 10%, which bounds the work per node.
_GRADES = 10
_NODE_KEYS = ("host", "template")
_PARENT_COLUMNS = (*_NODE_KEYS, "parent_labels", "parent_bad", "parent_prior")
_COUNTS = {"labels": "sum(labels)", "bad": "sum(bad)"}


@dataclass(frozen=True)
class TreeOptions:
    """Hyperparameters for fitting a template tree.

    Anything deeper than ``max_depth`` is treated as part of the last segment. A segment needs
    ``min_labels`` labelled pages to split from the wildcard. Two branches differ if their
    chi-square statistic reaches ``significance``, by default the critical value for p = 0.001.
    ``smoothing`` is the weight of a template's prior, as a pseudo-count of pages.
    """

    max_depth: int = 6
    min_labels: int = 5
    significance: float = 10.83
    smoothing: float = 4.0

    def __post_init__(self):
        if (
            min(self.max_depth, self.min_labels) < 1
            or min(self.significance, self.smoothing) <= 0
        ):
            raise ValueError(f"{self} needs positive numbers")

    def segments(self, path: str) -> str:
        """Return SQL that splits a path into normalised segments and appends ``END``."""
        normalised = substitute(f"substring({path}, 2)", _VARIABLE, "{n}")
        return (
            f"array_append(split({normalised}, '/', {self.max_depth:d}), {text(END)})"
        )

    def differ(self, bad: str, labels: str, other_bad: str, other_labels: str) -> str:
        """Return SQL for Pearson's chi-square test of whether two bad-page rates differ."""
        total = f"double({labels} + {other_labels})"
        total_bad = f"double({bad} + {other_bad})"
        cross_diff = (
            f"double({bad}) * ({other_labels}) - double({other_bad}) * ({labels})"
        )
        margins = (
            f"{total_bad} * ({total} - {total_bad}) * ({labels}) * ({other_labels})"
        )
        chi_square = f"try_divide({total} * pow({cross_diff}, 2), {margins})"
        return f"coalesce({chi_square} >= {double(self.significance)}, false)"

    def smoothed(self, bad: str, labels: str, prior: str) -> str:
        weight = double(self.smoothing)
        return f"({bad} + {weight} * {prior}) / ({labels} + {weight})"


class Level(NamedTuple):
    """The edges into the nodes at one depth, and their count. Wildcards have a null ``segment``."""

    edges: DataFrame
    size: int


@dataclass(frozen=True)
class TemplateTree:
    options: TreeOptions
    roots: Level
    levels: tuple[Level, ...]

    def templates(self) -> DataFrame:
        """Return each node's ``host``, ``template``, ``labels`` and ``bad`` counts, and purity."""
        levels = (self.roots, *self.levels)
        nodes = union_sources(
            *(level.edges.selectExpr("host", "child.*") for level in levels)
        )
        purity = self.options.smoothed("bad", "labels", "prior")
        return project(nodes.distinct(), *_NODE_KEYS, *_COUNTS, purity=purity)

    def match(self, paths: DataFrame) -> DataFrame:
        """Add the deepest matching ``template`` and its ``purity`` to each ``host, segments`` row.

        Both are null for a host without labels.
        """
        matched = _attach_roots(paths, self.roots)
        for depth, level in enumerate(self.levels):
            matched = _descend(matched, level, depth)
        return project(
            matched,
            *paths.columns,
            template="node.template",
            purity=self.options.smoothed("node.bad", "node.labels", "node.prior"),
        )


def fit_template_tree(
    examples: DataFrame, options: TreeOptions = TreeOptions()
) -> TemplateTree:
    """Fit a template tree on ``host``, ``path`` and ``is_bad``, ignoring rows with a null label.

    A template's *purity* is its bad-page rate, smoothed towards a prior. A host's prior is the rate
    across all examples. A branch's prior is its parent's purity excluding the branch's own pages,
    so no label is double-counted at any depth. Duplicate rows are each counted.
    """
    labelled = with_columns(
        examples.filter("is_bad IS NOT NULL"), segments=options.segments("path")
    )
    paths, metrics = stage_with_metrics(
        aggregate(
            labelled, ("host", "segments"), labels="count(*)", bad="count_if(is_bad)"
        ),
        share="coalesce(try_divide(sum(bad), sum(labels)), 0D)",
        depth="coalesce(max(size(segments)), 0)",
    )
    root = record(
        template="''", labels="labels", bad="bad", prior=double(metrics["share"])
    )
    roots = _level(project(aggregate(paths, ["host"], **_COUNTS), "host", child=root))
    paths, levels = _attach_roots(paths, roots), []
    for depth in range(metrics["depth"]):
        if levels:
            paths = stage(
                _descend(
                    paths.filter(f"size(segments) > {depth}"), levels[-1], depth - 1
                )
            )
        levels.append(
            _level(
                _build_child_edges(
                    with_columns(paths, segment=f"segments[{depth}]"), options
                )
            )
        )
    return TemplateTree(options, roots, tuple(levels))


def _level(edges: DataFrame) -> Level:
    staged, metrics = stage_with_metrics(edges, size="count(*)")
    return Level(staged, metrics["size"])


def _attach_roots(paths: DataFrame, roots: Level) -> DataFrame:
    joined = join_group_aggregates(paths, roots.edges, ["host"], count=roots.size)
    return with_columns(joined, template="child.template").withColumnRenamed(
        "child", "node"
    )


def _descend(paths: DataFrame, level: Level, depth: int) -> DataFrame:
    """Follow the matching edge, falling back to the wildcard. With neither, ``node`` is final."""
    named_edges = level.edges.filter("segment IS NOT NULL").withColumnRenamed(
        "child", "named"
    )
    wildcard_edges = project(
        level.edges.filter("segment IS NULL"), *_NODE_KEYS, wildcard="child"
    )
    joined = with_columns(paths, segment=f"get(segments, {depth})")
    joined = join_group_aggregates(
        joined, named_edges, (*_NODE_KEYS, "segment"), count=level.size
    )
    joined = join_group_aggregates(joined, wildcard_edges, _NODE_KEYS, count=level.size)
    child = "if(segment IS NULL, NULL, coalesce(named, wildcard))"
    advanced = with_columns(
        joined, node=f"coalesce({child}, node)", template=f"{child}.template"
    )
    return advanced.drop("segment", "named", "wildcard")


def _build_child_edges(paths: DataFrame, options: TreeOptions) -> DataFrame:
    """Build the outgoing edges of each path's current node."""
    parent_stats = {f"parent_{stat}": f"node.{stat}" for stat in (*_COUNTS, "prior")}
    siblings = aggregate(
        with_columns(paths, **parent_stats), (*_PARENT_COLUMNS, "segment"), **_COUNTS
    )
    other_counts = ("parent_bad - bad", "parent_labels - labels")
    is_named = f"labels >= {options.min_labels:d} AND {options.differ('bad', 'labels', *other_counts)}"
    graded = with_columns(
        siblings, grade=f"if({is_named}, int({_GRADES} * bad div labels), NULL)"
    )
    grades = aggregate(
        graded,
        (*_PARENT_COLUMNS, "grade"),
        first="min(segment)",
        members="count(*)",
        **_COUNTS,
    )
    named_segments = graded.filter("grade IS NOT NULL").select(
        *_NODE_KEYS, "grade", "segment"
    )
    branches = union_sources(
        skew_join(
            named_segments,
            _merge_grades(grades.filter("grade IS NOT NULL"), options),
            (*_NODE_KEYS, "grade"),
        ),
        grades.filter("grade IS NULL"),
    )
    branch_name = case_when(
        ("segment IS NULL", "'*'"),
        ("members = 1 AND first != '*'", "first"),
        otherwise="concat('{', first, ' and ', members - 1, ' more}')",
    )
    child = record(
        template=f"template || '/' || {branch_name}",
        labels="labels",
        bad="bad",
        prior=options.smoothed(*other_counts, "parent_prior"),
    )
    return project(branches, *_NODE_KEYS, "segment", child=child)


def _merge_grades(grades: DataFrame, options: TreeOptions) -> DataFrame:
    """Merge adjacent grades into branches and return the branch statistics for each grade.

    In ascending order of bad-page rate, each grade is merged into the previous branch unless their
    rates differ significantly.
    """
    entry = "struct(array(grade) AS grades, first, members, labels, bad)"
    nodes = aggregate(
        grades, _PARENT_COLUMNS, ordered=f"sort_array(collect_list({entry}))"
    )
    merged = record(
        grades="concat(_last.grades, _next.grades)",
        first="least(_last.first, _next.first)",
        **{field: f"_last.{field} + _next.{field}" for field in ("members", *_COUNTS)},
    )
    rates_differ = options.differ(
        "_last.bad", "_last.labels", "_next.bad", "_next.labels"
    )
    merge_step = let(
        f"if({rates_differ}, array_prepend(_done, _next), "
        f"concat(array({merged}), slice(_done, 2, {_GRADES})))",
        _last="_done[0]",
    )
    remaining = f"slice(ordered, 2, {_GRADES})"
    initial = "slice(ordered, 1, 1)"
    branches = (
        f"inline(aggregate({remaining}, {initial}, (_done, _next) -> {merge_step}))"
    )
    return with_columns(
        nodes.selectExpr(*_PARENT_COLUMNS, branches), grade="explode(grades)"
    )
