"""Exact and fuzzy line deduplication with a segment-based edit distance join, using only DataFrame functions.

If a line is split into `max_edits + 1` segments, any line within `max_edits` edits contains one of them unchanged at
nearly the same offset (Pass-Join; Li et al. 2011). Each distinct line is therefore indexed by its length class and
segments, and probes the index with the few substrings that could be a segment of an equally long or slightly shorter
line. This step shuffles only hashes. Lines that share a key are then fetched, paired and verified.

One earlier match is enough to remove a line, so skewed buckets are matched in rounds against increasingly large
batches of candidates, and a line stops probing once it has a match. A cluster of near-duplicates then needs a few
comparisons per line per round instead of all pairs, while an unmatched line is still compared with every candidate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helprank.llm.frames import Stage, let, scratch_tables, staged
from helprank.operators.joins import broadcast_if_small, lookup_join, union_all

# A document is identified by its id and text. `version` is the hash of the text.
_DOCUMENT_KEY = ["doc_id", "version"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_MAX_BROADCAST_KEYS = 1_000_000
_ALL_TURNS = range(1 << 48)


def banded_edit_distance(
    left: Column | str, right: Column | str, max_edits: int
) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds `max_edits` or either input is null.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyro 2003). One long holds the vertical deltas of the
    `2 * max_edits + 1` cells around the main diagonal, and the band shifts down one row per character of `right`.
    `max_edits` must be at most 30.
    """
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    padding_mask = (1 << max_edits) - 1

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        fields = {"rises": vertical_pos, "falls": vertical_neg, "distance": distance}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def compute_distance(left_chars: Column, right_chars: Column) -> Column:
        length_diff = F.size(left_chars) - F.size(right_chars)

        def build_match_mask(char: Column, index: Column) -> Column:
            matches = (
                F.get(left_chars, index + (bit - max_edits)) == char
                for bit in range(width)
            )
            return sum(
                F.when(is_match, 1 << bit).otherwise(0).cast("long")
                for bit, is_match in enumerate(matches)
            )

        def step(state: Column, match_mask: Column) -> Column:
            vertical_pos = state["rises"]
            vertical_neg = state["falls"]

            def advance(diagonal_zero: Column) -> Column:
                horizontal_pos = vertical_neg.bitwiseOR(
                    F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
                )
                shifted_diagonal = F.shiftright(diagonal_zero, 1)
                next_vertical_pos = diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                    F.bitwise_not(shifted_diagonal.bitwiseOR(horizontal_pos))
                )
                distance = (
                    state["distance"]
                    + 1
                    - F.getbit(diagonal_zero, length_diff + max_edits)
                )
                return make_state(
                    next_vertical_pos.bitwiseAND(band_mask),
                    shifted_diagonal.bitwiseAND(horizontal_pos),
                    distance,
                )

            carry_bits = (
                match_mask.bitwiseAND(vertical_pos) + vertical_pos
            ).bitwiseXOR(vertical_pos)
            return let(
                carry_bits.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask),
                advance,
            )

        initial_state = make_state(
            F.lit(band_mask ^ padding_mask), F.lit(padding_mask), F.abs(length_diff)
        )
        distance = F.aggregate(
            F.transform(right_chars, build_match_mask),
            initial_state,
            step,
            lambda state: state["distance"].cast("int"),
        )
        return F.when(
            F.abs(length_diff) <= max_edits,
            let(distance, lambda edits: F.when(edits <= max_edits, edits)),
        )

    return let(
        _characters(left),
        lambda left_chars: let(
            _characters(right),
            lambda right_chars: compute_distance(left_chars, right_chars),
        ),
    )


def _characters(text: Column | str) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n")) == ""


@dataclass(frozen=True)
class LineDeduplicator:
    """Removes lines that duplicate an earlier line in the corpus, either exactly or within `max_edits` edits.

    Lines are split on line feeds and ordered by doc_id (nulls first), then by position. Blank lines are always kept,
    and lines shorter than `min_length` code points match only exact duplicates. Rows with the same doc_id and text
    are treated as one document and get the same result. Skewed keys are joined in tiles of about `2 * part_rows`
    lines, and each matching round expands the candidate range by a factor of `wave_growth`. Neither setting affects
    the result.
    """

    max_edits: int = 2
    min_length: int = 20
    part_rows: int = 2048
    wave_growth: int = 32

    def __post_init__(self):
        if not 0 <= self.max_edits <= 30 or self.min_length < 2 * (self.max_edits + 1):
            raise ValueError(
                "max_edits must be from 0 to 30, and min_length at least 2 * (max_edits + 1)"
            )
        if self.part_rows < 1 or self.wave_growth < 2:
            raise ValueError("part_rows must be at least 1, and wave_growth at least 2")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate lines from each row's `text`, adding `n_lines` (original line count) and `n_removed`.

        These two overwrite existing columns of the same name, and all other columns are unchanged. A null text stays
        null and has zero lines. Empty input returns an empty result.
        """
        with scratch_tables(docs.sparkSession) as stage:
            first_occurrences = stage(self._first_occurrences(docs))
            near_duplicates = self._near_repeats(
                self._suspects(docs, first_occurrences, stage), stage
            )
            retained_lines = lookup_join(
                first_occurrences.select(*_LINE_KEY),
                near_duplicates,
                _LINE_KEY,
                "left_anti",
                match_nulls=True,
            )
            retained_by_doc = staged(
                retained_lines.groupBy(*_DOCUMENT_KEY).agg(
                    F.collect_list("line_no").alias("kept")
                )
            )

        keyed_docs = _select_with_document_key(docs, F.struct("*").alias("row"))
        with_lines = lookup_join(
            keyed_docs, retained_by_doc, _DOCUMENT_KEY, match_nulls=True
        ).withColumn("lines", F.split("row.text", "\n"))
        blank_line_nos = F.array_compact(
            F.transform("lines", lambda line, line_no: F.when(_is_blank(line), line_no))
        )
        with_retained = with_lines.withColumn(
            "kept",
            F.sort_array(F.concat(F.coalesce("kept", F.array()), blank_line_nos)),
        )
        text = F.array_join(
            F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
        )
        num_lines, num_retained = (
            F.coalesce(F.array_size(name), F.lit(0)) for name in ("lines", "kept")
        )
        row = (
            F.col("row")
            .withField("text", text)
            .withField("n_lines", num_lines)
            .withField("n_removed", num_lines - num_retained)
        )
        return with_retained.select(F.inline(F.array(row)))

    def drop_repeats(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `text`, keeping the input columns and dropping documents that lost all their non-blank lines."""
        cleaned = self.deduplicate(
            docs.select(
                "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
            )
        )
        retained_docs = cleaned.filter(
            (F.col("n_removed") == 0) | ~_is_blank(F.col("text"))
        )
        return retained_docs.select("text", "rest.*").to(docs.schema.toNullable())

    def links(self, docs: DataFrame) -> DataFrame:
        """Return (earlier, later, distance) for all pairs of distinct lines within `max_edits` edits.

        Each line is identified by its first occurrence, as a (doc_id, line_no) struct.
        """
        with scratch_tables(docs.sparkSession) as stage:
            candidate_lines = self._suspects(
                docs, stage(self._first_occurrences(docs)), stage
            )
            entries = self._entries(candidate_lines, stage)
            verified = staged(
                self._verified(
                    self._candidates(entries, self._crowded(entries), _ALL_TURNS),
                    candidate_lines,
                )
            )
        location_cols = (
            F.col(f"{side}_place").dropFields("version").alias(side)
            for side in ("earlier", "later")
        )
        return verified.filter("distance IS NOT NULL").select(
            *location_cols, "distance"
        )

    def _first_occurrences(self, docs: DataFrame) -> DataFrame:
        """Return the first location and the `keys` of each non-blank line, deduplicated by a 128-bit hash."""
        line = F.col("line")
        lines = _select_with_document_key(docs, F.col("text")).select(
            *_DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        non_blank_lines = lines.filter(~_is_blank(line)).withColumn(
            "length", F.length(line)
        )
        keys = F.when(
            F.col("length") >= self.min_length, self._keys(line, F.col("length"))
        )
        hashed = non_blank_lines.select(
            F.xxhash64(line).alias("high"),
            F.xxhash64("length", line).alias("low"),
            F.struct(*_LINE_KEY, keys.alias("keys")).alias("occurrence"),
        )
        return (
            hashed.groupBy("high", "low")
            .agg(F.min("occurrence").alias("first"))
            .select("first.*")
        )

    def _keys(self, line: Column, length: Column) -> Column:
        """Build a line's blocking keys: the hashes of its own segments, then those of its other probe substrings.

        Lengths with the same three leading bits form a class with one segment layout, so a line rarely probes more
        than one index. Segment `i` can be assumed to have at most `i` edits before it and `max_edits - i` after it,
        which bounds how far it can shift.
        """
        segments = range(self.max_edits + 1)
        segment_shifts = [(i, 0) for i in segments]
        segment_shifts += [
            (i, shift)
            for i in segments
            for shift in range(-min(i, self.max_edits - i), i + 1)
            if shift
        ]

        def get_length_class(size: Column) -> Column:
            return size - size % F.call_function(
                "shiftleft", F.lit(1), F.greatest(F.length(F.bin(size)) - 3, F.lit(0))
            )

        def hash_substrings(length_class: Column) -> Column:
            width = (length_class / len(segments)).cast("int")
            return F.array(
                *(
                    F.xxhash64(
                        length_class,
                        F.lit(i),
                        line.substr(width * i + shift + 1, width),
                    )
                    for i, shift in segment_shifts
                )
            )

        length_classes = (
            get_length_class(F.greatest(length - length_diff, F.lit(self.min_length)))
            for length_diff in segments
        )
        return F.flatten(
            F.transform(F.array_distinct(F.array(*length_classes)), hash_substrings)
        )

    def _suspects(
        self, docs: DataFrame, first_occurrences: DataFrame, stage: Stage
    ) -> DataFrame:
        """Return (line_id, place, line, shared) for lines that share a blocking key indexed by at least one of them.

        Line ids increase in `place` order.
        """
        entries = first_occurrences.select(
            *_LINE_KEY, F.posexplode("keys").alias("rank", "key")
        )
        entries = entries.select(
            *_LINE_KEY, "key", (F.col("rank") <= self.max_edits).alias("indexed")
        )
        shared_keys = (
            entries.groupBy("key")
            .agg(((F.count("*") > 1) & F.max("indexed")).alias("met"))
            .filter("met")
        )
        matched_entries = lookup_join(
            entries,
            broadcast_if_small(shared_keys.select("key"), _MAX_BROADCAST_KEYS),
            "key",
            "left_semi",
        )
        keys_by_line = matched_entries.groupBy(*_LINE_KEY).agg(
            F.collect_set(F.struct("key", "indexed")).alias("shared")
        )
        candidates_by_doc = stage(
            keys_by_line.groupBy(*_DOCUMENT_KEY).agg(
                F.collect_list(F.struct("line_no", "shared")).alias("wanted")
            )
        )

        candidate_docs = lookup_join(
            _select_with_document_key(docs, F.col("text")),
            candidates_by_doc,
            _DOCUMENT_KEY,
            "inner",
            match_nulls=True,
        )

        def add_line_text(lines: Column) -> Column:
            return F.transform(
                "wanted",
                lambda candidate: candidate.withField(
                    "line", F.get(lines, candidate["line_no"])
                ),
            )

        candidate_lines = candidate_docs.select(
            *_DOCUMENT_KEY, F.inline(let(F.split("text", "\n"), add_line_text))
        ).dropDuplicates(_LINE_KEY)
        line_id = F.monotonically_increasing_id().alias("line_id")
        return stage(
            candidate_lines.orderBy(*_LINE_KEY).select(
                line_id, F.struct(*_LINE_KEY).alias("place"), "line", "shared"
            )
        )

    def _near_repeats(self, candidate_lines: DataFrame, stage: Stage) -> DataFrame:
        """Return the locations of candidate lines within `max_edits` edits of an earlier one, matching in rounds."""
        entries = self._entries(candidate_lines, stage)
        slot_range = range(self.wave_growth)
        results = []
        while True:
            skewed_buckets = self._crowded(entries)
            verified = self._verified(
                self._candidates(entries, skewed_buckets, slot_range), candidate_lines
            )
            min_distances = verified.groupBy("later", "later_place").agg(
                F.min("distance").alias("distance")
            )
            duplicates = stage(
                min_distances.filter("distance IS NOT NULL").withColumnRenamed(
                    "later", "line_id"
                )
            )
            results.append(duplicates.select("later_place.*"))

            pending_buckets = skewed_buckets.filter(
                f"size > {slot_range.stop} AND probes > 0"
            ).select("bucket")
            if pending_buckets.isEmpty():
                return union_all(results)
            pending_entries = lookup_join(
                lookup_join(entries, pending_buckets, "bucket", "left_semi"),
                duplicates,
                "line_id",
            )
            is_unmatched = F.expr("probing AND distance IS NULL")
            entries = stage(
                pending_entries.withColumn("probing", is_unmatched).select(
                    entries.columns
                )
            )
            slot_range = range(slot_range.stop, slot_range.stop * self.wave_growth)

    def _entries(self, candidate_lines: DataFrame, stage: Stage) -> DataFrame:
        """Return one (line_id, length, parity, indexed, probing, bucket) row per bucket of each candidate line.

        Many variants of a line share most segments, so each segment's bucket is subdivided. Characters are split into
        `2 * max_edits + 1` classes and an edit affects at most two, so at least one class has the same subsequence in
        both lines. An edit also changes at most four bigrams, which bounds the Hamming distance between the lines'
        bigram parity words.
        """
        num_classes = 2 * self.max_edits + 1
        code_points = F.col("codes")

        def hash_subsequence(char_class: int) -> Column:
            return F.xxhash64(
                F.lit(char_class),
                F.filter(code_points, lambda code: code % num_classes == char_class),
            )

        def get_bigram_bit(code: Column, index: Column) -> Column:
            return F.call_function(
                "shiftleft",
                F.lit(1).cast("long"),
                F.hash(code, F.get(code_points, index + 1)),
            )

        parity = F.aggregate(
            F.transform(code_points, get_bigram_bit),
            F.lit(0).cast("long"),
            lambda acc, bit: acc.bitwiseXOR(bit),
        )
        line_features = candidate_lines.withColumn(
            "codes", F.transform(F.split("line", ""), lambda char: F.ascii(char))
        ).select(
            "line_id",
            "shared",
            F.size(code_points).alias("length"),
            parity.alias("parity"),
            F.array(*map(hash_subsequence, range(num_classes))).alias("readings"),
        )
        entries = (
            stage(line_features)
            .select("*", F.inline("shared"))
            .withColumn("reading", F.explode("readings"))
        )
        bucket = F.xxhash64("key", "reading").alias("bucket")
        return entries.select(
            "line_id",
            "length",
            "parity",
            "indexed",
            F.lit(True).alias("probing"),
            bucket,
        )

    def _crowded(self, entries: DataFrame) -> DataFrame:
        """Return (bucket, size, probes) for skewed buckets, which are too large to finish in the first round."""
        bucket_sizes = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), F.count_if("probing").alias("probes")
        )
        return broadcast_if_small(bucket_sizes.filter(F.col("size") > self.wave_growth))

    def _candidates(
        self, entries: DataFrame, skewed_buckets: DataFrame, slot_range: range
    ) -> DataFrame:
        """Return distinct (earlier, later) id pairs for lines that share a bucket and are close in length and parity.

        The later line must still be probing, and the earlier line's slot (its id hash scaled to the bucket size) must
        be in `slot_range`. Both sides of the join are salted, with one tile per combination of salts.
        """
        with_sizes = lookup_join(entries, skewed_buckets, "bucket").fillna(
            1, ["size", "probes"]
        )
        slot = f"floor(pmod(xxhash64(line_id), {_ALL_TURNS.stop}) / {_ALL_TURNS.stop} * size)"
        num_probe_salts = f"ceil(probes / {self.part_rows})"
        num_target_salts = f"ceil((least(size, {slot_range.stop}) - {slot_range.start}) / {self.part_rows})"
        targets = with_sizes.filter(
            f"probes > 0 AND {slot} >= {slot_range.start} AND {slot} < {slot_range.stop}"
        ).selectExpr(
            "*",
            f"({slot} - {slot_range.start}) DIV {self.part_rows} AS offer_part",
            f"explode(sequence(0L, {num_probe_salts} - 1)) AS probe_part",
        )
        probes = with_sizes.filter("probing").selectExpr(
            "*",
            f"explode(sequence(0L, {num_target_salts} - 1)) AS offer_part",
            f"pmod(xxhash64(line_id), {num_probe_salts}) AS probe_part",
        )
        length_diff = "abs(later.length - earlier.length)"
        join_conditions = (
            "earlier.tile = later.tile",
            "earlier.line_id < later.line_id",
            "if(earlier.length <= later.length, earlier.indexed, later.indexed)",
            f"{length_diff} <= {self.max_edits}",
            f"bit_count(earlier.parity ^ later.parity) <= {4 * self.max_edits} - {length_diff}",
        )
        tile = F.xxhash64("bucket", "offer_part", "probe_part").alias("tile")
        earlier = targets.select("*", tile).alias("earlier")
        later = probes.select("*", tile).alias("later")
        pairs = later.join(earlier, F.expr(" AND ".join(join_conditions)))
        return (
            pairs.select("earlier.line_id", "later.line_id")
            .toDF("earlier", "later")
            .distinct()
        )

    def _verified(self, pairs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
        """Add both line locations and the edit `distance` (null if above `max_edits`) to each candidate pair."""
        for side in ("earlier", "later"):
            line_lookup = candidate_lines.select("line_id", "place", "line").toDF(
                side, f"{side}_place", f"{side}_line"
            )
            pairs = lookup_join(pairs, line_lookup, side)
        distance = banded_edit_distance("later_line", "earlier_line", self.max_edits)
        return pairs.withColumn("distance", distance).drop("earlier_line", "later_line")


def _select_with_document_key(docs: DataFrame, content: Column) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("version"), content)
