"""Format conversations for supervised training and compute their loss spans.

To avoid string concatenation, each turn is represented as segments: template markers, role and text.
Segment lengths and cumulative offsets determine each byte's output position. The bytes for a batch of
conversations are scattered into one preallocated Arrow buffer, which directly backs the output column.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.batches import (
    SLICE_SIZE,
    get_group_offsets,
    map_batches,
    rebatch_by_group,
)
from tallyhouse.sources.scratch import stage

SECTION_TURNS = 4096

_EXAMPLE_KEYS = ["conv_id", "section", "piece"]
_FORMATTED_SCHEMA = "conv_id {}, section bigint, piece bigint, text string, n_turns int, loss_spans array<struct<start: int, end: int>>"

# The segments of a turn, in order. Any of them may be empty.
_BEGIN, _HEADER, _ROLE, _AFTER_ROLE, _TEXT, _FOOTER = _SEGMENTS = range(6)


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation and its turns.

    A turn whose role is in `roles` is rendered as header, text and footer. Other turns use the three
    `named_role` strings around the role name and text. To prevent turn injection, control strings in texts
    and role names are escaped by inserting a backslash after their first character, even if backslashes are
    already there. All other backslashes are left unchanged, so unescaping restores the text exactly.
    """

    named_role: tuple[str, str, str]
    roles: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    begin: str = ""
    learned_role: str = "assistant"
    learn_footer: bool = False

    def __post_init__(self):
        suffixes = "".join(control[1:] for control in self.controls)
        if any(
            len(control) < 2 or "\\" in control or control[0] in suffixes
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs a first character that occurs nowhere else, and no backslash"
            )
        if any(
            first.startswith(second) for first, second in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin another")

    @cached_property
    def controls(self) -> list[str]:
        """The distinct control strings, sorted."""
        markers = [
            *self.named_role,
            *(marker for pair in self.roles.values() for marker in pair),
        ]
        return sorted({*markers, *filter(None, [self.begin])})

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        return F.regexp_replace(text, self._escape_points(r"\\*+"), r"$1\\")

    def unescape(self, text: str) -> str:
        """Reverse `escape`, restoring the original text."""
        return self._escapes.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and unescaped text of each turn in a formatted conversation."""
        role_by_header = {header: role for role, (header, _) in self.roles.items()}
        _, *parts = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        role_name = ""
        for control, text in zip(parts[::2], map(self.unescape, parts[1::2])):
            if control == self.named_role[0]:
                role_name = text
            elif control == self.named_role[1] or control in role_by_header:
                yield role_by_header.get(control, role_name), text

    @cached_property
    def _escapes(self) -> re.Pattern:
        return re.compile(self._escape_points(r"\\++") + r"\\")

    def _escape_points(self, backslash_pattern: str) -> str:
        alternatives = (
            f"{re.escape(control[0])}(?={backslash_pattern}{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(alternatives)})"


BRACKET_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[OUT]", "</s>"),
    },
    named_role=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
CHATML_TEMPLATE = ChatTemplate(
    named_role=("<|im_start|>", "<|im_sep|>", "<|im_end|>"), learn_footer=True
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    section_turns: int = SECTION_TURNS,
    piece_bytes: int = 2**23,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text` into one `text` per conversation.

    `loss_spans` holds the code point range of each text from the template's `learned_role`. Long conversations
    span multiple rows, ordered by `section` and `piece`. Those returned by `find_long_conversations` are split
    into sections that are shuffled independently, and a new piece starts every `piece_bytes`.

    Turns are not deduplicated. A null role or text is treated as empty, null turn numbers sort first, and ties are
    broken by role and text. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    filled_df = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    joined_df = filled_df.join(
        find_long_conversations(turns, section_turns),
        F.expr("conv_id <=> long_id"),
        "left",
    )
    sectioned_df = joined_df.select(
        *filled_df.columns,
        F.expr("coalesce(floor((turn - first_turn) / stride), 0) AS section"),
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    preceding_window = section_window.rowsBetween(Window.unboundedPreceding, -1)
    bytes_before = F.coalesce(
        F.sum(F.octet_length("role") + F.octet_length("text") + 1).over(
            preceding_window
        ),
        F.lit(0),
    )
    ordered_df = sectioned_df.select(
        "conv_id",
        "section",
        F.floor(bytes_before / piece_bytes).alias("piece"),
        *(template.escape(F.col(name)).alias(name) for name in ("role", "text")),
    )
    schema = _FORMATTED_SCHEMA.format(turns.schema["conv_id"].dataType.simpleString())
    return map_batches(ordered_df, partial(_format_batches, template=template), schema)


def find_long_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Return the id (`long_id`) and split parameters of each conversation with more than `section_turns` turns.

    Starting at `first_turn`, each section spans `stride` turn numbers and holds `section_turns` turns on average.
    """
    turn = F.col("turn").cast("double")
    turn_count = F.count("*")
    stride = (F.max(turn) - F.min(turn) + 1) * section_turns / turn_count
    agg_exprs = (
        turn_count.alias("size"),
        F.min(turn).alias("first_turn"),
        stride.alias("stride"),
    )
    return stage(
        turns.groupBy(F.col("conv_id").alias("long_id"))
        .agg(*agg_exprs)
        .filter(F.col("size") > section_turns)
    )


def _format_batches(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[dict]:
    for batch in rebatch_by_group(batches, _EXAMPLE_KEYS):
        example_offsets = get_group_offsets(batch, _EXAMPLE_KEYS)
        for chunk in arrays.chunk_by_size(
            np.diff(arrays.flatten_texts(batch["text"])[1][example_offsets]), SLICE_SIZE
        ):
            bounds = example_offsets[chunk.start : chunk.stop + 1]
            yield _assemble_examples(
                batch[bounds[0] : bounds[-1]], bounds - bounds[0], template
            )


def _assemble_examples(
    turns: pa.RecordBatch, example_offsets: np.ndarray, template: ChatTemplate
) -> dict:
    """Build the output columns for complete examples, delimited in `turns` by `example_offsets`."""
    sources, starts, lengths = _build_segments(turns, example_offsets, template)
    offsets = arrays.lengths_to_offsets(lengths.ravel())
    output_starts = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for segment, source in enumerate(sources):
        sizes = lengths[:, segment]
        output[arrays.concat_ranges(output_starts[:, segment], sizes)] = source[
            arrays.concat_ranges(starts[:, segment], sizes)
        ]

    loss_mask = np.asarray(pc.equal(turns["role"], template.learned_role))
    span_bounds = (
        output_starts[loss_mask, _TEXT],
        output_starts[loss_mask, _FOOTER]
        + template.learn_footer * lengths[loss_mask, _FOOTER],
    )
    text_bounds = offsets[example_offsets * len(_SEGMENTS)]
    base_offsets = arrays.to_code_point_offsets(output, text_bounds)[
        arrays.owners(example_offsets)[loss_mask]
    ]
    start, end = (
        arrays.to_code_point_offsets(output, byte_offsets) - base_offsets
        for byte_offsets in span_bounds
    )
    return {name: turns[name].take(example_offsets[:-1]) for name in _EXAMPLE_KEYS} | {
        "text": arrays.unflatten_bytes(buffer, text_bounds).view(pa.large_string()),
        "n_turns": np.diff(example_offsets),
        "loss_spans": arrays.unflatten_lists(
            arrays.build_int_structs(start=start, end=end),
            arrays.lengths_to_offsets(loss_mask)[example_offsets],
        ),
    }


def _build_segments(
    turns: pa.RecordBatch, example_offsets: np.ndarray, template: ChatTemplate
) -> tuple:
    """Return the source buffer for each segment type, and each turn's start offsets and lengths in those buffers."""
    role_markers = [
        (header, "", footer) for header, footer in template.roles.values()
    ] + [template.named_role]
    markers, marker_offsets = arrays.flatten_texts(
        pa.array(["", template.begin, *(m for triple in role_markers for m in triple)])
    )
    role_indices = np.asarray(
        pc.index_in(turns["role"], pa.array(template.roles, pa.string())).fill_null(
            len(template.roles)
        )
    )

    is_first_turn = np.zeros(len(turns), np.int64)
    is_first_turn[example_offsets[:-1]] = 1
    is_first_turn *= (np.asarray(turns["section"]) == 0) & (
        np.asarray(turns["piece"]) == 0
    )
    turn_indices = np.arange(len(turns))
    segment_specs = {
        _BEGIN: (markers, marker_offsets, is_first_turn),
        _HEADER: (markers, marker_offsets, 2 + 3 * role_indices),
        _ROLE: (*arrays.flatten_texts(turns["role"]), turn_indices),
        _AFTER_ROLE: (markers, marker_offsets, 3 + 3 * role_indices),
        _TEXT: (*arrays.flatten_texts(turns["text"]), turn_indices),
        _FOOTER: (markers, marker_offsets, 4 + 3 * role_indices),
    }.values()
    starts = np.column_stack(
        [offsets[indices] for _, offsets, indices in segment_specs]
    )
    lengths = np.column_stack(
        [np.diff(offsets)[indices] for _, offsets, indices in segment_specs]
    )
    lengths[role_indices < len(template.roles), _ROLE] = 0
    return [data for data, _, _ in segment_specs], starts, lengths
