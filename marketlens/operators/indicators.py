"""Per-symbol price indicators over tumbling event-time windows.

Layout of the computation (one shuffle of the feed, whatever the skew):

1. Accepted records (ticks and context records) get their window and their
   segment (a slice of the window; the whole window by default) and are
   hash-partitioned by ``(stock_symbol, segment_start)`` and sorted by
   ``(ts, seq)``.  A hot symbol is spread over all of its segments instead of
   landing in one task, so no ``Window.partitionBy(symbol)`` ever runs over
   ticks; a shorter segment splits a busy symbol's window further.
2. Inside each segment, running window frames give every tick its previous
   tick's close; replayed copies (same ``seq``) sit next to each other and are
   dropped.
3. One aggregate per segment, on the same partitioning (no new shuffle), gives
   close sums, gain and loss sums, the bar, the first and last ticks, the
   recursive-EMA pieces and the latest context records.
4. The per-segment table, whose size grows with time and not with volume, is
   ordered per symbol to carry the previous segment's last close (for the first
   change of a segment) and the recursive EMA across segments, then rolled up
   into windows.

The previous close therefore crosses window boundaries exactly as a per-symbol
``lag`` would, and a NULL close breaks the chain on both sides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import config as C
from marketlens.functions import json as J
from marketlens.functions.time import bucket_end, bucket_start, duration_micros
from marketlens.operators.decode import event_ts, kind
from marketlens.operators.validation import OBJ, with_acceptance
from marketlens.session import checkpointed

KEY = ["stock_symbol", "window_start"]
SEG = ["stock_symbol", "segment_start"]
ORDER = ["ts", "seq"]

TICK_FIELDS = (
    ("opening_price", "double"), ("closing_price", "double"), ("high", "double"),
    ("low", "double"), ("volume", "bigint"),
)
CONTEXT_FIELDS = (
    ("sentiment_score", "double"), ("sentiment_magnitude", "double"), ("market_cap", "double"),
    ("pe_ratio", "double"), ("order_type", "string"), ("price", "double"), ("quantity", "bigint"),
    ("indicator_name", "string"), ("value", "double"),
)
_GETTERS = {"string": J.as_string, "double": J.as_double, "bigint": J.as_long}


def alpha_for(period: int) -> float:
    """Smoothing factor of a ``period`` EMA: 2 / (period + 1)."""
    return 2.0 / (period + 1)


# --------------------------------------------------------------------------
# Records
# --------------------------------------------------------------------------

def feed_records(feed: DataFrame, listings: DataFrame, kinds=None, with_context: bool = True,
                 economic_optional: bool = False) -> DataFrame:
    """Accepted feed messages with a valid event time, typed for the indicators.

    Columns: seq, kind, stock_symbol, timestamp, ts, the tick fields, ``close``
    (closing_price unless NaN) and, with ``with_context``, the context fields.
    ``kinds`` restricts the record kinds kept (default: all)."""
    v = with_acceptance(feed, listings, economic_optional=economic_optional)
    obj = F.col(OBJ)
    fields = TICK_FIELDS + (CONTEXT_FIELDS if with_context else ())
    decoded = v.select(
        "seq", "_accepted",
        kind(obj).alias("kind"),
        J.as_string(J.member(obj, "stock_symbol")).alias("stock_symbol"),
        J.as_double(J.member(obj, "timestamp")).alias("timestamp"),
        event_ts(obj).alias("ts"),
        *[_GETTERS[t](J.member(obj, name)).alias(name) for name, t in fields],
    )
    keep = F.col("_accepted") & F.col("ts").isNotNull()
    if kinds is not None:
        keep = keep & F.col("kind").isin(list(kinds))
    # Filter the decoded values themselves: behind the fence Catalyst cannot
    # push the filter down and re-derive each value inside its condition.
    out = J.fence(decoded).where(keep).drop("_accepted")
    return out.withColumn("close", F.when(~F.isnan("closing_price"), F.col("closing_price")))


def ticks_only(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == F.lit(C.TICK))


# --------------------------------------------------------------------------
# Segment pass: one shuffle by (symbol, segment), running frames inside
# --------------------------------------------------------------------------

def _segment_of(duration: str, segment: str | None) -> str:
    seg = segment or duration
    if duration_micros(duration) % duration_micros(seg):
        raise ValueError(f"segment {seg!r} must divide the window {duration!r}")
    return seg


def segment_rows(records: DataFrame, duration: str = C.WINDOW, segment: str | None = None) -> DataFrame:
    """Deduplicated records with their window, their segment and, for ticks,
    the previous tick's close inside the same segment.

    A segment is a slice of a window (the whole window by default): rows are
    hash-partitioned by (symbol, segment) and sorted by (ts, seq), so a busy
    symbol's window can be spread over several tasks by choosing a shorter
    ``segment``.  Adds window_start, segment_start, is_tick, prev_close,
    first_in_segment (no earlier tick in the segment), close_rank (non-NULL
    closes up to this tick) and segment_closes (non-NULL closes in the
    segment)."""
    seg = _segment_of(duration, segment)
    r = (records.withColumn("window_start", bucket_start(F.col("ts"), duration))
         .withColumn("segment_start", bucket_start(F.col("ts"), seg)))
    w = Window.partitionBy(*SEG).orderBy(*ORDER)
    r = r.withColumn("_prev_seq", F.lag("seq").over(w))
    r = r.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))).drop("_prev_seq")
    is_tick = F.col("kind") == F.lit(C.TICK)
    tick_close = F.when(is_tick, F.struct(F.col("close").alias("c")))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tick_nonnull = F.when(is_tick, F.col("close"))
    prev = F.last(tick_close, ignorenulls=True).over(before)
    return (
        r.withColumn("is_tick", is_tick)
        .withColumn("_prev", prev)
        .withColumn("prev_close", F.col("_prev.c"))
        .withColumn("first_in_segment", F.col("_prev").isNull())
        .withColumn("close_rank", F.count(tick_nonnull).over(upto))
        .withColumn("segment_closes", F.count(tick_nonnull).over(whole))
        .drop("_prev")
    )


def _order_struct() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _latest(cond: Column, fields: list[str]) -> Column:
    """Fields (plus ts and seq) of the latest row satisfying ``cond``."""
    value = F.struct(*[F.col(f) for f in fields], *[F.col(c) for c in ORDER])
    return F.max_by(F.when(cond, value), F.when(cond, _order_struct()))


def segment_summary(rows: DataFrame, period: int = C.EMA_PERIOD, with_context: bool = True) -> DataFrame:
    """One row per (symbol, segment) of ``segment_rows`` output.  It runs on
    the segment partitioning, so Spark adds no exchange."""
    a = alpha_for(period)
    t = F.col("is_tick")
    not_first = t & ~F.col("first_in_segment")
    change = F.col("close") - F.col("prev_close")
    order = F.when(t, _order_struct())
    weight = F.pow(F.lit(1.0 - a), (F.col("segment_closes") - F.col("close_rank")).cast("double"))
    aggs = [
        F.count(F.when(t, F.lit(1))).alias("n_ticks"),
        F.sum(F.when(t, F.col("close"))).alias("close_sum"),
        F.count(F.when(t, F.col("close"))).alias("n_closes"),
        F.coalesce(F.sum(F.when(not_first, F.greatest(change, F.lit(0.0)))), F.lit(0.0)).alias("inner_gain"),
        F.coalesce(F.sum(F.when(not_first, F.greatest(-change, F.lit(0.0)))), F.lit(0.0)).alias("inner_loss"),
        F.min_by(F.when(t, F.struct(F.col("close").alias("close"), F.col("opening_price").alias("open"))), order).alias("first"),
        F.max_by(
            F.when(t, F.struct(
                F.col("close").alias("close"), F.col("closing_price").alias("closing_price"),
                F.col("prev_close").alias("prev_close"), F.col("first_in_segment").alias("first_in_segment"),
                F.col("timestamp").alias("timestamp"), F.col("seq").alias("seq"), F.col("ts").alias("ts"))),
            order).alias("last"),
        F.max(F.when(t & ~F.isnan("high"), F.col("high"))).alias("high"),
        F.min(F.when(t & ~F.isnan("low"), F.col("low"))).alias("low"),
        F.sum(F.when(t, F.col("volume"))).alias("volume"),
        F.sum(F.when(t & F.col("close").isNotNull(), F.lit(a) * F.col("close") * weight)).alias("ema_b"),
        F.min_by(F.col("close"), F.when(t & F.col("close").isNotNull(), _order_struct())).alias("first_close"),
    ]
    if with_context:
        aggs += [
            _latest(F.col("kind") == F.lit(C.NEWS_SENTIMENT), ["sentiment_score", "sentiment_magnitude"]).alias("news"),
            _latest(F.col("kind") == F.lit(C.MARKET_DATA), ["market_cap", "pe_ratio"]).alias("market"),
            _latest(F.col("kind") == F.lit(C.ORDER_BOOK), ["order_type", "price", "quantity"]).alias("orders"),
            _latest(F.col("kind") == F.lit(C.ECONOMIC_INDICATOR), ["indicator_name", "value"]).alias("economy"),
        ]
    return rows.groupBy(*SEG, "window_start").agg(*aggs)


def segment_table(summary: DataFrame, period: int = C.EMA_PERIOD, recursive: bool = True) -> DataFrame:
    """Segments holding a tick, with what crosses segment boundaries.

    Ordered per symbol (this table grows with time, not with volume):
    prev_last (last close of the previous segment), seg_gain and seg_loss
    (gain and loss sums including the segment's first change), seg_ema (the
    lag-based EMA at the segment's last tick) and, with ``recursive``,
    ema_end and ema_in (recursive EMA at the end of the segment and entering
    it)."""
    a = alpha_for(period)
    s = summary.where(F.col("n_ticks") > 0)
    sw = Window.partitionBy("stock_symbol").orderBy("segment_start")
    s = s.withColumn("prev_last", F.lag(F.col("last.close")).over(sw))
    first_change = F.col("first.close") - F.col("prev_last")
    s = (s.withColumn("seg_gain", F.col("inner_gain") + F.greatest(first_change, F.lit(0.0)))
         .withColumn("seg_loss", F.col("inner_loss") + F.greatest(-first_change, F.lit(0.0))))
    prev_for_last = F.when(F.col("last.first_in_segment"), F.col("prev_last")).otherwise(F.col("last.prev_close"))
    s = s.withColumn(
        "seg_ema",
        F.when(prev_for_last.isNull(), F.col("last.close"))
        .otherwise(prev_for_last + (F.col("last.close") - prev_for_last) * F.lit(a)),
    )
    if not recursive:
        return s
    return _with_recursive_ema(s, a)


def _with_recursive_ema(seg: DataFrame, alpha: float) -> DataFrame:
    """Add ema_end and ema_in to the per-symbol segment table.

    With K the running count of closes, the EMA after segment j is
    sum over i <= j of D_i * r**(K_j - K_i), r = 1 - alpha, where D_i is the
    segment's own contribution (the symbol's first segment with a close
    contributes its whole start).  Closes are grouped into blocks of ``m``
    closes; the sum keeps the current and the previous block (older ones weigh
    below 1e-150), and each block is scaled to its own end so no power exceeds
    r**-m.  Everything is a running or range window sum: one linear pass."""
    r = 1.0 - alpha
    m = _block_size(alpha)
    n = F.col("n_closes")
    k = F.sum(n).over(Window.partitionBy("stock_symbol").orderBy("segment_start")
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seg = seg.withColumn("_k", k).withColumn("_blk", F.floor(F.col("_k") / F.lit(m)))
    decay = F.pow(F.lit(r), n.cast("double"))
    b = F.coalesce(F.col("ema_b"), F.lit(0.0))
    starts = (n > 0) & (F.col("_k") == n)
    d = F.when(n == 0, F.lit(0.0)).when(starts, decay * F.col("first_close") + b).otherwise(b)
    scale = F.pow(F.lit(r), ((F.col("_blk") + 1) * F.lit(m) - F.col("_k")).cast("double"))
    seg = seg.withColumn("_term", d * scale)
    in_block = (Window.partitionBy("stock_symbol", "_blk").orderBy("segment_start")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_block = Window.partitionBy("stock_symbol").orderBy("_blk").rangeBetween(-1, -1)
    seg = seg.withColumn("_s", F.sum("_term").over(in_block)).withColumn("_p", F.sum("_term").over(prev_block))
    k_d = F.col("_k").cast("double")
    blk_end = ((F.col("_blk") + 1) * F.lit(m)).cast("double")
    end = (F.pow(F.lit(r), k_d - blk_end) * F.col("_s")
           + F.pow(F.lit(r), k_d - blk_end + F.lit(float(m))) * F.coalesce(F.col("_p"), F.lit(0.0)))
    seg = seg.withColumn("ema_end", F.when(F.col("_k") > 0, end))
    sw = Window.partitionBy("stock_symbol").orderBy("segment_start")
    return seg.withColumn("ema_in", F.lag("ema_end").over(sw)).drop("_k", "_blk", "_term", "_s", "_p")


def window_table(summary: DataFrame, duration: str = C.WINDOW, period: int = C.EMA_PERIOD,
                 recursive: bool = False, split: bool = False) -> DataFrame:
    """Indicators per symbol window holding a tick, rolled up from segments.

    Columns: stock_symbol, window_start, window_end, n_ticks, moving_average,
    avg_gain, avg_loss, rs, rsi, ema (lag-based, at the last tick), the bar
    fields and the latest context records; with ``recursive`` also
    ema_recursive (at the last tick) and ema_in (entering the window).

    ``split`` says segments are shorter than windows: context records are
    then rolled up from every segment of the window, ticks or not."""
    seg = segment_table(summary, period, recursive)
    by_segment = F.col("segment_start")
    last = F.struct(
        F.col("last.close").alias("close"), F.col("last.closing_price").alias("closing_price"),
        F.col("last.timestamp").alias("timestamp"), F.col("last.seq").alias("seq"), F.col("last.ts").alias("ts"),
        F.col("seg_ema").alias("ema"))
    aggs = [
        F.sum("n_ticks").alias("n_ticks"),
        F.sum("close_sum").alias("_close_sum"),
        F.sum("n_closes").alias("_n_closes"),
        F.sum("seg_gain").alias("_gain"),
        F.sum("seg_loss").alias("_loss"),
        F.min_by(F.col("first.open"), by_segment).alias("opening_price"),
        F.max_by(last, by_segment).alias("_last"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
    ]
    if recursive:
        aggs += [F.max_by("ema_end", by_segment).alias("ema_recursive"), F.min_by("ema_in", by_segment).alias("ema_in")]
    context = [c for c in ("news", "market", "orders") if c in summary.columns]

    def latest_of(c):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.struct(F.col(f"{c}.ts"), F.col(f"{c}.seq")))).alias(c)
    if not split:
        aggs += [latest_of(c) for c in context]
    w = seg.groupBy("stock_symbol", "window_start").agg(*aggs)
    if split and context:
        ctx = summary.groupBy("stock_symbol", "window_start").agg(*[latest_of(c) for c in context])
        w = w.join(ctx, ["stock_symbol", "window_start"], "left")
    n = F.col("n_ticks").cast("double")
    w = (w.withColumn("moving_average", F.when(F.col("_n_closes") > 0, F.col("_close_sum") / F.col("_n_closes")))
         .withColumn("avg_gain", F.col("_gain") / n).withColumn("avg_loss", F.col("_loss") / n))
    w = (w.withColumn("rs", F.when(F.col("avg_loss") != 0, F.col("avg_gain") / F.col("avg_loss")))
         .withColumn("rsi", F.when(F.col("avg_loss") == 0, F.lit(100.0))
                     .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("rs")))))
    if "economy" in summary.columns:
        # Economic records belong to every symbol's window: take the latest of
        # the window over all symbols (windows without ticks included) from the
        # segment table, which is bounded by time, and join on window_start.
        economy = (
            summary.where(F.col("economy").isNotNull())
            .groupBy("window_start")
            .agg(F.max_by("economy", F.struct(F.col("economy.ts"), F.col("economy.seq"))).alias("economy"))
        )
        w = w.join(economy, "window_start", "left")
        context.append("economy")
    return w.select(
        "stock_symbol", "window_start", bucket_end(F.col("window_start"), duration).alias("window_end"),
        "n_ticks", "moving_average", "avg_gain", "avg_loss", "rs", "rsi",
        F.col("_last.ema").alias("ema"), *(["ema_recursive", "ema_in"] if recursive else []),
        "opening_price", "high", "low", F.col("_last.closing_price").alias("closing_price"),
        F.col("_last.close").alias("close"), "volume", F.col("_last.timestamp").alias("timestamp"),
        F.col("_last.seq").alias("seq"), F.col("_last.ts").alias("last_ts"), *context,
    )


def indicator_windows(records: DataFrame, duration: str = C.WINDOW, period: int = C.EMA_PERIOD,
                      with_context: bool = True, recursive: bool = False,
                      segment: str | None = None) -> DataFrame:
    """``window_table`` straight from accepted records."""
    rows = segment_rows(records, duration, segment)
    split = _segment_of(duration, segment) != duration
    return window_table(segment_summary(rows, period, with_context), duration, period, recursive, split)


# --------------------------------------------------------------------------
# Per-tick operators
# --------------------------------------------------------------------------

def tick_changes(records: DataFrame, duration: str = C.WINDOW, period: int = C.EMA_PERIOD,
                 segment: str | None = None) -> DataFrame:
    """Every tick with ``prev`` (previous tick's close of its symbol in
    (ts, seq) order, across windows), ``change``, ``gain``, ``loss`` and the
    lag-based ``ema``.

    Only the first tick of each segment needs the previous segment's last
    close; it comes from the segment table, joined on the segment key the
    ticks are already partitioned by."""
    a = alpha_for(period)
    # The ticks feed both the per-tick rows and the carry table: materialise
    # them once (partitioning kept) instead of parsing and shuffling twice.
    rows = checkpointed(segment_rows(ticks_only(records), duration, segment))
    summary = segment_summary(rows, period, with_context=False)
    sw = Window.partitionBy("stock_symbol").orderBy("segment_start")
    carry = (summary.where(F.col("n_ticks") > 0)
             .select(*SEG, F.lag(F.col("last.close")).over(sw).alias("_carry")))
    joined = rows.join(carry, SEG, "left")
    prev = F.when(F.col("first_in_segment"), F.col("_carry")).otherwise(F.col("prev_close"))
    change = F.col("close") - F.col("prev")
    return (
        joined.withColumn("prev", prev)
        .withColumn("change", change)
        .withColumn("gain", F.coalesce(F.greatest(F.col("change"), F.lit(0.0)), F.lit(0.0)))
        .withColumn("loss", F.coalesce(F.greatest(-F.col("change"), F.lit(0.0)), F.lit(0.0)))
        .withColumn("ema", F.when(F.col("prev").isNull(), F.col("close"))
                    .otherwise(F.col("prev") + (F.col("close") - F.col("prev")) * F.lit(a)))
        .drop("_carry")
    )


def price_change(records: DataFrame, duration: str = C.WINDOW) -> DataFrame:
    """Close minus the symbol's previous close, per tick: seq, stock_symbol, ts, close, change."""
    return tick_changes(records, duration).select("seq", "stock_symbol", "ts", "close", "change")


def gain_loss(records: DataFrame, duration: str = C.WINDOW) -> DataFrame:
    """Non-negative gain and loss per tick; both 0 when the change is NULL."""
    return tick_changes(records, duration).select("seq", "stock_symbol", "gain", "loss")


def ema_lag(records: DataFrame, period: int = C.EMA_PERIOD, duration: str = C.WINDOW) -> DataFrame:
    """The lag-based EMA per tick: close blended with the previous close."""
    return tick_changes(records, duration, period).select("seq", "stock_symbol", "ema")


def _block_size(alpha: float) -> int:
    """Closes per block when summing EMA weights: a close more than one block
    back weighs less than 1e-150, which no price can make up for, and powers
    stay within the range of doubles."""
    r = 1.0 - alpha
    return max(1, int(math.ceil(math.log(1e-150) / math.log(r)))) if r > 0.0 else 1


def ema_recursive(records: DataFrame, period: int = C.EMA_PERIOD, duration: str = C.WINDOW,
                  segment: str | None = None) -> DataFrame:
    """The standard recursive EMA per tick: starts at the symbol's first
    non-NULL close, NULL closes keep the previous value.

    The EMA entering each segment comes from the segment table.  Inside a
    segment, with q the rank of a close, the EMA at a tick of rank q_i is
    r**q_i * ema_in + sum of a * c_j * r**(q_i - q_j) over the closes so far
    (the symbol's very first close enters whole).  The sum runs in blocks of
    closes, each scaled to its end, keeping the current and previous block:
    running and range window sums on the segment partitioning, in the JVM."""
    a = alpha_for(period)
    r = 1.0 - a
    m = _block_size(a)
    rows = checkpointed(segment_rows(ticks_only(records), duration, segment))
    segs = segment_table(segment_summary(rows, period, with_context=False), period, recursive=True)
    t = rows.select("seq", *SEG, "ts", "close", "close_rank").join(segs.select(*SEG, "ema_in"), SEG, "left")
    q = F.col("close_rank")
    t = t.withColumn("_blk", F.floor(q / F.lit(m)))
    has_close = F.col("close").isNotNull()
    starts = has_close & F.col("ema_in").isNull() & (q == 1)
    weight = F.when(starts, F.lit(1.0)).otherwise(F.lit(a))
    scale = F.pow(F.lit(r), ((F.col("_blk") + 1) * F.lit(m) - q).cast("double"))
    t = t.withColumn("_term", F.when(has_close, weight * F.col("close") * scale).otherwise(F.lit(0.0)))
    in_block = (Window.partitionBy(*SEG, "_blk").orderBy(*ORDER)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    prev_block = Window.partitionBy(*SEG).orderBy("_blk").rangeBetween(-1, -1)
    t = t.withColumn("_s", F.sum("_term").over(in_block)).withColumn("_p", F.sum("_term").over(prev_block))
    qd = q.cast("double")
    blk_end = ((F.col("_blk") + 1) * F.lit(m)).cast("double")
    inner = (F.pow(F.lit(r), qd - blk_end) * F.col("_s")
             + F.pow(F.lit(r), qd - blk_end + F.lit(float(m))) * F.coalesce(F.col("_p"), F.lit(0.0)))
    carried = F.coalesce(F.pow(F.lit(r), qd) * F.col("ema_in"), F.lit(0.0))
    ema = F.when(F.col("ema_in").isNotNull() | (q > 0), carried + inner)
    return t.select("seq", "stock_symbol", ema.alias("ema"))


# --------------------------------------------------------------------------
# Per-window operators
# --------------------------------------------------------------------------

def moving_average(records: DataFrame, duration: str = C.WINDOW) -> DataFrame:
    """Mean of the non-NULL closes per symbol and tumbling window."""
    t = indicator_windows(ticks_only(records), duration, with_context=False)
    return t.select("window_start", "window_end", "stock_symbol", "moving_average")


def avg_gain_loss(records: DataFrame, duration: str = C.WINDOW) -> DataFrame:
    """Mean gain and mean loss per symbol window, zero-change ticks counted."""
    t = indicator_windows(ticks_only(records), duration, with_context=False)
    return t.select("window_start", "window_end", "stock_symbol", "avg_gain", "avg_loss")


def rsi(records: DataFrame, duration: str = C.WINDOW) -> DataFrame:
    """RS and RSI per symbol window, without smoothing: 100 when no loss."""
    t = indicator_windows(ticks_only(records), duration, with_context=False)
    return t.select("window_start", "window_end", "stock_symbol", "rs", "rsi")


def window_bar(records: DataFrame, duration: str = C.WINDOW, period: int = C.EMA_PERIOD) -> DataFrame:
    """Open, high, low, close and volume per symbol window, with the last
    tick's epoch time, seq and lag-based EMA."""
    t = indicator_windows(ticks_only(records), duration, period, with_context=False)
    return t.select("window_start", "window_end", "stock_symbol", "opening_price", "high", "low",
                    "closing_price", "volume", "timestamp", "seq", "ema", "n_ticks")


def join_indicators(ma: DataFrame, rsi_df: DataFrame) -> DataFrame:
    """Left equi-join of per-window moving averages with per-window RSI on
    window and symbol; no row is added or lost."""
    right = rsi_df.select("window_start", "stock_symbol", "rsi")
    return ma.join(right, ["window_start", "stock_symbol"], "left").select(
        "window_start", "window_end", "stock_symbol", "moving_average", "rsi")


def compute_indicators(records: DataFrame, duration: str = C.WINDOW, period: int = C.EMA_PERIOD) -> DataFrame:
    """The indicator table: moving average, RSI, lag-based EMA and tick count
    per symbol window, from one pass over the ticks."""
    t = indicator_windows(ticks_only(records), duration, period, with_context=False)
    return t.select("window_start", "window_end", "stock_symbol", "moving_average", "rsi", "ema", "n_ticks")


def enrich_context(windows: DataFrame) -> DataFrame:
    """Latest same-window context per symbol window.

    ``windows`` is ``indicator_windows(..., with_context=True)``.  Sentiment,
    market data and order book come from the symbol's own records; the
    economic record is the latest of the window over all symbols."""
    return windows.select(
        "window_start", "stock_symbol",
        F.col("news.sentiment_score").alias("sentiment_score"),
        F.col("news.sentiment_magnitude").alias("sentiment_magnitude"),
        F.col("market.market_cap").alias("market_cap"), F.col("market.pe_ratio").alias("pe_ratio"),
        F.col("orders.order_type").alias("order_type"), F.col("orders.price").alias("price"),
        F.col("orders.quantity").alias("quantity"),
        F.col("economy.indicator_name").alias("indicator_name"), F.col("economy.value").alias("value"),
        *[c for c in windows.columns if c not in ("window_start", "stock_symbol")],
    )
