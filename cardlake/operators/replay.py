"""Per-card replay of authorization and status-change requests.

Authorization and the card lifecycle are sequential per card: a declined
request consumes no allowance and a rejected status change leaves the status
alone, so neither a running-sum window nor `lag` can decide a request. Both are
replayed here in one engine.

Plan: requests of both kinds become one event table carrying each card's
starting state (joins on card_id, done by Spark). Events are hash-partitioned
by card and sorted within partitions; `mapInArrow` then streams each partition
through a small state machine in Arrow batches. State is one card's balances,
daily allowance and lifecycle stamps, so memory is independent of how many
requests a card has, and every card is decided in parallel with the others.
The Python step is only the decision arithmetic, on integer cents and epoch
microseconds.
"""

from __future__ import annotations

import sys
from datetime import timedelta

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.columns import CREDIT_TYPES, SPEND_TYPES, utc_date, utc_timestamp
from cardlake.functions.money import amount_valid, from_cents, parse_amount, to_cents
from cardlake.operators.quality import row_rules, union_all
from cardlake.operators.spend import daily_spend
from cardlake.session import fix_partitions, reuse

# Legal card status moves.
LEGAL_MOVES = {
    "PENDING_ACTIVATION": {"ACTIVE"},
    "ACTIVE": {"BLOCKED_TEMPORARY", "BLOCKED_FRAUD", "CANCELLED", "LOST", "STOLEN", "EXPIRED"},
    "BLOCKED_TEMPORARY": {"ACTIVE", "BLOCKED_FRAUD", "CANCELLED"},
    "BLOCKED_FRAUD": {"CANCELLED"},
    "LOST": {"CANCELLED"},
    "STOLEN": {"CANCELLED"},
}
# Moves that stamp cancelled_at and cancellation_reason.
CANCELLING = {"CANCELLED", "LOST", "STOLEN"}

STATUS_EVENT = 0
AUTH_EVENT = 1

EVENT_SCHEMA = (
    "kind int, request_id bigint, card_id string, order_micros bigint, day int, requested_micros bigint, "
    "card_found boolean, card_status string, activated_at bigint, cancelled_at bigint, "
    "cancellation_reason string, updated_at bigint, "
    "account_found boolean, account_id string, available bigint, pending bigint, balance bigint, "
    "credit_limit bigint, single_limit bigint, daily_limit bigint, online_limit bigint, guard_single bigint, "
    "amount bigint, amount_valid boolean, transaction_type string, status string, is_online boolean, seed bigint, "
    "static_rule string, pre_code int, pre_source string, target string, reason string, status_now string"
)
EVENT_COLUMNS = [f.split()[0] for f in EVENT_SCHEMA.split(", ")]

OUTPUT_SCHEMA = pa.schema([
    ("kind", pa.int32()), ("request_id", pa.int64()), ("card_id", pa.string()), ("outcome", pa.string()),
    ("error_code", pa.int32()), ("source", pa.string()), ("decline_reason", pa.string()),
    ("account_id", pa.string()), ("available", pa.int64()), ("pending", pa.int64()), ("balance", pa.int64()),
    ("previous_status", pa.string()), ("new_status", pa.string()),
    ("activated_before", pa.int64()), ("activated_after", pa.int64()),
    ("cancelled_before", pa.int64()), ("cancelled_after", pa.int64()),
    ("reason_before", pa.string()), ("reason_after", pa.string()),
    ("updated_before", pa.int64()), ("updated_after", pa.int64()),
])
OUTPUT_DDL = ("kind int, request_id bigint, card_id string, outcome string, error_code int, source string, "
              "decline_reason string, account_id string, available bigint, pending bigint, balance bigint, "
              "previous_status string, new_status string, activated_before bigint, activated_after bigint, "
              "cancelled_before bigint, cancelled_after bigint, reason_before string, reason_after string, "
              "updated_before bigint, updated_after bigint")

# The replay step runs in Python workers; ship this module's code with the task so that
# workers need no copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPEND = set(SPEND_TYPES)
_CREDIT = set(CREDIT_TYPES)


class CardState:
    """Mutable state of one card during a replay."""

    __slots__ = ("card_found", "status", "activated", "cancelled", "reason", "updated", "account_found",
                 "account_id", "available", "pending", "balance", "credit_limit", "spent")

    def __init__(self, row: dict):
        self.card_found = bool(row["card_found"])
        self.status = row["card_status"]
        self.activated = row["activated_at"]
        self.cancelled = row["cancelled_at"]
        self.reason = row["cancellation_reason"]
        self.updated = row["updated_at"]
        self.account_found = bool(row["account_found"])
        self.account_id = row["account_id"]
        self.available = row["available"]
        self.pending = row["pending"]
        self.balance = row["balance"]
        self.credit_limit = row["credit_limit"]
        self.spent: dict = {}


def _gt(a, b) -> bool:
    """SQL `a > b`: unknown (null operand) is not true."""
    return a is not None and b is not None and a > b


class Validity:
    """Entering-state offsets for which a replayed slice keeps every decision.

    A slice replayed from a guessed entering state makes the same decisions from the
    true state when the offsets (true minus guess) of available balance, pending amount
    and the first day's spend per type lie within these inclusive integer bounds: each
    state-dependent comparison met on the way adds one bound.
    """

    __slots__ = ("first_day", "a_lo", "a_hi", "p_lo", "p_hi", "s_lo", "s_hi")

    def __init__(self, first_day):
        self.first_day = first_day
        self.a_lo = self.p_lo = None
        self.a_hi = self.p_hi = None
        self.s_lo: dict = {}
        self.s_hi: dict = {}

    @staticmethod
    def _max(a, b):
        return b if a is None else max(a, b)

    @staticmethod
    def _min(a, b):
        return b if a is None else min(a, b)

    def holds(self, da: int, dp: int, ds: dict) -> bool:
        if (self.a_lo is not None and da < self.a_lo) or (self.a_hi is not None and da > self.a_hi):
            return False
        if (self.p_lo is not None and dp < self.p_lo) or (self.p_hi is not None and dp > self.p_hi):
            return False
        for t in set(self.s_lo) | set(self.s_hi) | set(ds):
            v = ds.get(t, 0)
            if (t in self.s_lo and v < self.s_lo[t]) or (t in self.s_hi and v > self.s_hi[t]):
                return False
        return True

    def to_json(self) -> dict:
        return {"first_day": self.first_day, "a_lo": self.a_lo, "a_hi": self.a_hi, "p_lo": self.p_lo,
                "p_hi": self.p_hi, "s_lo": self.s_lo, "s_hi": self.s_hi}

    @classmethod
    def from_json(cls, d: dict) -> "Validity":
        v = cls(d["first_day"])
        v.a_lo, v.a_hi, v.p_lo, v.p_hi = d["a_lo"], d["a_hi"], d["p_lo"], d["p_hi"]
        v.s_lo, v.s_hi = dict(d["s_lo"]), dict(d["s_hi"])
        return v


def decide_authorization(s: CardState, e: dict, track: Validity | None = None) -> dict:
    """Decide one authorization request against the card state, updating it when accepted.

    With `track`, every comparison that depends on the entering state narrows its bounds.
    """
    out = {"outcome": "REJECTED", "error_code": None, "source": None, "decline_reason": None}
    if not e["amount_valid"]:
        out.update(error_code=51000, source="amount")
        return out
    if not s.card_found:
        out.update(error_code=51000, source="card")
        return out
    if not s.account_found:
        out.update(error_code=51000, source="account")
        return out
    amount, ttype, effective, reason = e["amount"], e["transaction_type"], e["status"], None
    spend = ttype in _SPEND
    # the card's status when the request is decided: set per event when status changes are
    # replayed alongside, else the card's own
    status = e.get("status_now") or s.status
    if effective == "AUTHORIZED":
        if status != "ACTIVE":
            reason = "CARD_NOT_ACTIVE"
        elif spend:
            spent = (e["seed"] or 0) + s.spent.get((e["day"], ttype), 0)
            daily = e["daily_limit"]
            if _gt(amount, e["single_limit"]):
                reason = "EXCEEDS_SINGLE_TRANSACTION_LIMIT"
            elif amount is not None and _gt(spent + amount, daily):
                reason = "EXCEEDS_DAILY_LIMIT"
                if track is not None and e["day"] == track.first_day:
                    track.s_lo[ttype] = Validity._max(track.s_lo.get(ttype), daily - spent - amount + 1)
            else:
                if track is not None and amount is not None and daily is not None and e["day"] == track.first_day:
                    track.s_hi[ttype] = Validity._min(track.s_hi.get(ttype), daily - spent - amount)
                if e["is_online"] and _gt(amount, e["online_limit"]):
                    reason = "EXCEEDS_ONLINE_LIMIT"
                elif _gt(amount, s.available):
                    reason = "INSUFFICIENT_FUNDS"
                    if track is not None:
                        track.a_hi = Validity._min(track.a_hi, amount - s.available - 1)
                elif track is not None and amount is not None:
                    track.a_lo = Validity._max(track.a_lo, amount - s.available)
        if reason:
            effective = "DECLINED"
    if e["static_rule"]:
        out["source"] = e["static_rule"]
        return out
    if amount is not None and amount <= 0 and ttype not in _CREDIT:
        out.update(error_code=51000, source="guard_positive_amount")
        return out
    if effective != "DECLINED" and spend and status != "ACTIVE":
        out.update(error_code=51001, source="guard_active_card")
        return out
    if effective != "DECLINED" and spend and _gt(amount, e["guard_single"]):
        out.update(error_code=51002, source="guard_single_limit")
        return out
    available, pending, balance = s.available, s.pending, s.balance
    if effective == "AUTHORIZED":
        available, pending = available - amount, pending + amount
    elif effective == "POSTED":
        balance, available = balance + amount, available - amount
    if effective in ("AUTHORIZED", "POSTED"):
        if s.credit_limit is not None and s.credit_limit < 0:
            out["source"] = "range:credit_limit"
            return out
        if _gt(available, s.credit_limit):
            if track is not None:
                track.a_lo = Validity._max(track.a_lo, s.credit_limit - available + 1)
            out["source"] = "available_within_limit"
            return out
        if track is not None and s.credit_limit is not None:
            track.a_hi = Validity._min(track.a_hi, s.credit_limit - available)
        if pending is not None and pending < 0:
            if track is not None:
                track.p_hi = Validity._min(track.p_hi, -pending - 1)
            out["source"] = "range:pending_amount"
            return out
        if track is not None and pending is not None:
            track.p_lo = Validity._max(track.p_lo, -pending)
        s.available, s.pending, s.balance = available, pending, balance
        key = (e["day"], ttype)
        s.spent[key] = s.spent.get(key, 0) + amount
    out.update(outcome=effective, decline_reason=reason)
    return out


def decide_status(s: CardState, e: dict) -> dict:
    """Apply one status-change request to the card state."""
    out = {"outcome": "REJECTED", "error_code": None, "source": None, "decline_reason": None}
    if e["pre_code"] is not None or e["pre_source"] is not None:
        out.update(error_code=e["pre_code"], source=e["pre_source"])
        return out
    if not s.card_found:
        out.update(error_code=51000, source="update_card_status")
        return out
    target = e["target"]
    if target is not None and target == s.status:
        out["outcome"] = "NO_OP"
        return out
    if target not in LEGAL_MOVES.get(s.status, ()):
        out.update(error_code=51001, source="update_card_status")
        return out
    if e["static_rule"]:
        out["source"] = e["static_rule"]
        return out
    now = e["requested_micros"]
    s.status = target
    if target == "ACTIVE" and s.activated is None:
        s.activated = now
    if target in CANCELLING:
        s.cancelled, s.reason = now, e["reason"]
    s.updated = now
    out["outcome"] = "APPLIED"
    return out


def replay_partition(batches):
    """Stream one partition of card-sorted events through the per-card state machine."""
    state, current = None, object()
    names = [f.name for f in OUTPUT_SCHEMA]
    for batch in batches:
        cols = batch.to_pydict()
        n = batch.num_rows
        out = {k: [] for k in names}
        keys = list(cols)
        for i in range(n):
            e = {k: cols[k][i] for k in keys}
            if e["card_id"] != current:
                current, state = e["card_id"], CardState(e)
            before = (state.status, state.activated, state.cancelled, state.reason, state.updated)
            if e["kind"] == AUTH_EVENT:
                d = decide_authorization(state, e)
            else:
                d = decide_status(state, e)
            known = state.card_found
            has_account = known and state.account_found
            row = {
                "kind": e["kind"], "request_id": e["request_id"], "card_id": e["card_id"], **d,
                "account_id": state.account_id if has_account else None,
                "available": state.available if has_account else None,
                "pending": state.pending if has_account else None,
                "balance": state.balance if has_account else None,
                "previous_status": before[0] if known else None, "new_status": state.status if known else None,
                "activated_before": before[1], "activated_after": state.activated,
                "cancelled_before": before[2], "cancelled_after": state.cancelled,
                "reason_before": before[3], "reason_after": state.reason,
                "updated_before": before[4], "updated_after": state.updated,
            }
            for k in names:
                out[k].append(row[k])
        yield pa.RecordBatch.from_pydict(out, schema=OUTPUT_SCHEMA)


# Chunked replay of authorization requests -------------------------------------------------
#
# A card with a large share of the requests would keep one task busy. Here events are
# range-partitioned on (card, time), so such a card's requests are split over several
# partitions, each replayed in parallel. The first card slice of a partition may continue
# a slice of the previous partition; it is replayed from the card's starting state as a
# guess while its Validity bounds are recorded. A chain over the per-partition summaries
# (one or two per partition, so bounded by the partition count) hands each continued slice
# the state its predecessor leaves: inside the bounds the slice's decisions stand and its
# balances shift by the offset; outside, the slice is replayed again from that state. All such
# slices are replayed at once, also those whose predecessor may still change: what a slice
# leaves depends little on where it started (a used-up daily allowance stays used up), so
# a few rounds settle a card however many partitions it covers.

CHUNK_OUTPUT_DDL = OUTPUT_DDL + ", _pid int"
CHUNK_SCHEMA = pa.schema(list(OUTPUT_SCHEMA) + [pa.field("_pid", pa.int32())])
SUMMARY_KIND = -1


def _exit_state(s: CardState, day) -> dict:
    spent = {t: v for (d, t), v in s.spent.items() if d == day}
    return {"a": s.available, "p": s.pending, "b": s.balance, "day": day, "spent": spent}


def chunked_partition(overrides: dict):
    """mapInArrow function: replay a partition's slices, emitting decided rows and slice summaries.

    `overrides` maps (partition, card) to an exact entering state for slices replayed again.
    """
    names = [f.name for f in CHUNK_SCHEMA]

    def run(batches):
        import json as _json
        out = {k: [] for k in names}
        state, current, pid, first_card, slice_idx = None, object(), None, None, -1
        track, guess, last_day = None, None, None

        def summary(kind_label, card, info):
            row = {k: None for k in names}
            row.update(kind=SUMMARY_KIND, card_id=card, request_id=slice_idx, source=_json.dumps(info),
                       outcome=kind_label, _pid=pid)
            for k in names:
                out[k].append(row[k])

        def close(final: bool):
            """Summaries: the partition's first slice (it may continue the previous partition) and its last."""
            if state is None or not (slice_idx == 0 or final):
                return
            info = {"exit": _exit_state(state, last_day), "account": bool(state.card_found and state.account_found)}
            if slice_idx == 0:
                info.update(guess=guess, validity=track.to_json())
                summary("FIRST", current, info)
            if final:
                summary("LAST", current, info)

        for batch in batches:
            cols = batch.to_pydict()
            keys = list(cols)
            for i in range(batch.num_rows):
                e = {k: cols[k][i] for k in keys}
                if pid is None:
                    pid = e["_pid"]
                if e["card_id"] != current:
                    close(False)
                    current, slice_idx = e["card_id"], slice_idx + 1
                    state = CardState(e)
                    ov = overrides.get((pid, current))
                    if ov is not None:
                        state.available, state.pending, state.balance = ov["a"], ov["p"], ov["b"]
                        state.spent = {(ov["day"], t): v for t, v in ov["spent"].items()}
                    if slice_idx == 0:
                        track, guess = Validity(e["day"]), _exit_state(state, e["day"])
                last_day = e["day"]
                d = decide_authorization(state, e, track if slice_idx == 0 else None)
                has_account = state.card_found and state.account_found
                row = {"kind": e["kind"], "request_id": e["request_id"], "card_id": e["card_id"], **d,
                       "account_id": state.account_id if has_account else None,
                       "available": state.available if has_account else None,
                       "pending": state.pending if has_account else None,
                       "balance": state.balance if has_account else None,
                       "previous_status": (e.get("status_now") or state.status) if state.card_found else None,
                       "new_status": (e.get("status_now") or state.status) if state.card_found else None,
                       "activated_before": state.activated, "activated_after": state.activated,
                       "cancelled_before": state.cancelled, "cancelled_after": state.cancelled,
                       "reason_before": state.reason, "reason_after": state.reason,
                       "updated_before": state.updated, "updated_after": state.updated, "_pid": pid}
                for k in names:
                    out[k].append(row[k])
            if len(out["kind"]) >= 4096:
                yield pa.RecordBatch.from_pydict(out, schema=CHUNK_SCHEMA)
                out = {k: [] for k in names}
        close(True)
        if out["kind"]:
            yield pa.RecordBatch.from_pydict(out, schema=CHUNK_SCHEMA)

    return run


def _enter_slice(slice_run: dict, enter: dict) -> tuple[bool, tuple[int, int, int], dict]:
    """A slice's last run seen from another entering state: whether its decisions stand, the offset of its
    balances, and the state it leaves (an estimate if they don't stand)."""
    guess, ends = slice_run["guess"], dict(slice_run["exit"])
    bounds = Validity.from_json(slice_run["validity"])
    spent = enter["spent"] if enter["day"] == bounds.first_day else {}
    more = {t: spent.get(t, 0) - guess["spent"].get(t, 0) for t in set(spent) | set(guess["spent"])}
    offset = tuple(enter[k] - guess[k] for k in "apb")
    stands = bounds.holds(offset[0], offset[1], more)
    ends.update({k: ends[k] + d for k, d in zip("apb", offset)})
    if ends["day"] == bounds.first_day:
        left = ends["spent"]
        ends["spent"] = {t: left.get(t, 0) + more.get(t, 0) if stands else max(left.get(t, 0), spent.get(t, 0))
                         for t in set(left) | set(more)}
    return stands, offset, ends


def chain_slices(slices: dict[int, dict]) -> tuple[dict, dict]:
    """Walk partitions in order; returns the balance offsets of continued slices whose decisions stand, and the
    entering states of those to replay again, both by (partition, card)."""
    offsets, replays = {}, {}
    card = leaves = None
    for pid in sorted(slices):
        own = slices[pid]
        if own["card"] == card and own["first"]["account"]:
            enter = leaves
            stands, offset, leaves = _enter_slice(own["first"], enter)
            if not stands:
                replays[pid, card] = enter
            elif any(offset):
                offsets[pid, card] = offset
        else:
            leaves = own["first"]["exit"]
        card = own["card"]
        if own["last_card"] != card:
            card, leaves = own["last_card"], own["last"]["exit"]
    return offsets, replays


def settle_slices(summaries: list[dict], replay_again) -> tuple[dict, dict, int]:
    """Replay continued slices until each starts where its predecessor ends.

    `replay_again(entering states, round)` returns the summaries of one more run. Returns the final balance offsets,
    the round whose rows count for each slice replayed again, and the number of rounds. Every round settles at least the
    first open slice, whose entering state is exact by then.
    """
    slices: dict[int, dict] = {}
    for r in summaries:
        own = slices.setdefault(r["_pid"], {})
        own.update({"card": r["card_id"], "first": r["info"]} if r["outcome"] == "FIRST"
                   else {"last_card": r["card_id"], "last": r["info"]})
    counts_from, rounds = {}, 0
    while True:
        offsets, replays = chain_slices(slices)
        if not replays:
            return offsets, counts_from, rounds
        rounds += 1
        for r in replay_again(replays, rounds):
            if r["outcome"] == "FIRST":
                slices[r["_pid"]]["first"] = r["info"]
        counts_from.update(dict.fromkeys(replays, rounds))


def chunked_replay(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Authorization replay that splits cards with many requests over partitions (see above)."""
    import json
    from cardlake.session import work_root

    spark = events.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["card_id", "order_micros", "kind", "request_id"]
    ranged = (events.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = fix_partitions(ranged)
    first = reuse(ranged.mapInArrow(chunked_partition({}), CHUNK_OUTPUT_DDL))

    def summaries_of(df):
        rows = df.filter(F.col("kind") == SUMMARY_KIND).select("_pid", "card_id", "outcome", "source").collect()
        return [{"_pid": r["_pid"], "card_id": r["card_id"], "outcome": r["outcome"],
                 "info": json.loads(r["source"])} for r in rows]

    runs = [first]

    def replay_again(replays, _):
        keys = spark.createDataFrame(list(replays), "_pid int, card_id string")
        runs.append(reuse(ranged.join(F.broadcast(keys), ["_pid", "card_id"], "left_semi")
                          .mapInArrow(chunked_partition(replays), CHUNK_OUTPUT_DDL)))
        return summaries_of(runs[-1])

    offsets, counts_from, rounds = settle_slices(summaries_of(first), replay_again)
    chunked_replay.last_run = {"partitions": n, "rounds": rounds, "replayed": len(counts_from), "shifted": len(offsets)}
    cols = [f.split()[0] for f in OUTPUT_DDL.split(", ")]
    rows = union_all([run.withColumn("_run", F.lit(k)) for k, run in enumerate(runs)]).filter(F.col("kind") != SUMMARY_KIND)
    if not offsets and not counts_from:
        return rows.select(*cols)
    final = spark.createDataFrame([(*k, counts_from.get(k, 0), *offsets.get(k, (0, 0, 0))) for k in offsets.keys() | counts_from.keys()],
                                  "_pid int, card_id string, _final int, _da bigint, _dp bigint, _db bigint")
    rows = rows.join(F.broadcast(final), ["_pid", "card_id"], "left").filter(F.col("_run") == F.coalesce("_final", F.lit(0)))
    for name, offset in (("available", "_da"), ("pending", "_dp"), ("balance", "_db")):
        rows = rows.withColumn(name, F.col(name) + F.coalesce(offset, F.lit(0)))
    return rows.select(*cols)


# Chunked replay of status changes ---------------------------------------------------------
#
# Status decisions depend only on the current status, which takes few values: the eight
# declared statuses or the card's stored one. The first slice of each partition is therefore
# also replayed from every candidate entering status at once, recording the exit status and
# the stamps it sets. The chain over partitions then knows every continued slice's exact
# entering state without replaying anything, and one more parallel pass replays only the
# continued slices whose entering state differs from the card's stored row.

STATUS_CANDIDATES = ("PENDING_ACTIVATION", "ACTIVE", "BLOCKED_TEMPORARY", "BLOCKED_FRAUD", "EXPIRED", "CANCELLED",
                     "LOST", "STOLEN")


def _lifecycle(s: CardState) -> dict:
    return {"status": s.status, "activated": s.activated, "cancelled": s.cancelled, "reason": s.reason,
            "updated": s.updated}


def status_chunked_partition(overrides: dict):
    names = [f.name for f in CHUNK_SCHEMA]

    def run(batches):
        import json as _json
        out = {k: [] for k in names}
        state, current, pid, slice_idx = None, object(), None, -1
        guess, probes, effects = None, None, None

        def summary(label, info):
            row = {k: None for k in names}
            row.update(kind=SUMMARY_KIND, card_id=current, request_id=slice_idx, source=_json.dumps(info),
                       outcome=label, _pid=pid)
            for k in names:
                out[k].append(row[k])

        def close(final: bool):
            if state is None or not (slice_idx == 0 or final):
                return
            info = {"exit": _lifecycle(state), "known": bool(state.card_found)}
            if slice_idx == 0:
                table = {c: {"exit": p.status, **effects[c]} for c, p in probes.items()} if probes else None
                info.update(guess=guess, table=table, overridden=probes is None)
                summary("FIRST", info)
            if final:
                summary("LAST", info)

        for batch in batches:
            cols = batch.to_pydict()
            keys = list(cols)
            for i in range(batch.num_rows):
                e = {k: cols[k][i] for k in keys}
                if pid is None:
                    pid = e["_pid"]
                if e["card_id"] != current:
                    close(False)
                    current, slice_idx = e["card_id"], slice_idx + 1
                    state = CardState(e)
                    ov = overrides.get((pid, current))
                    probes = None
                    if ov is not None:
                        state.status, state.activated, state.cancelled = ov["status"], ov["activated"], ov["cancelled"]
                        state.reason, state.updated = ov["reason"], ov["updated"]
                    elif slice_idx == 0 and state.card_found:
                        probes, effects = {}, {}
                        for cand in set(STATUS_CANDIDATES) | {state.status}:
                            p = CardState(e)
                            p.status, p.activated, p.cancelled, p.reason, p.updated = cand, None, None, None, None
                            probes[cand] = p
                            effects[cand] = {"first_active": None, "cancel": None, "applied": None}
                    guess = _lifecycle(state)
                if probes is not None:
                    for cand, p in probes.items():
                        if decide_status(p, e)["outcome"] == "APPLIED":
                            fx = effects[cand]
                            if p.status == "ACTIVE" and fx["first_active"] is None:
                                fx["first_active"] = p.updated
                            if p.status in CANCELLING:
                                fx["cancel"] = [p.cancelled, p.reason]
                            fx["applied"] = p.updated
                before = _lifecycle(state)
                d = decide_status(state, e)
                known = state.card_found
                row = {"kind": e["kind"], "request_id": e["request_id"], "card_id": e["card_id"], **d,
                       "account_id": None, "available": None, "pending": None, "balance": None,
                       "previous_status": before["status"] if known else None,
                       "new_status": state.status if known else None,
                       "activated_before": before["activated"], "activated_after": state.activated,
                       "cancelled_before": before["cancelled"], "cancelled_after": state.cancelled,
                       "reason_before": before["reason"], "reason_after": state.reason,
                       "updated_before": before["updated"], "updated_after": state.updated, "_pid": pid}
                for k in names:
                    out[k].append(row[k])
            if len(out["kind"]) >= 4096:
                yield pa.RecordBatch.from_pydict(out, schema=CHUNK_SCHEMA)
                out = {k: [] for k in names}
        close(True)
        if out["kind"]:
            yield pa.RecordBatch.from_pydict(out, schema=CHUNK_SCHEMA)

    return run


def chain_status_slices(summaries: list[dict]) -> dict:
    """Exact entering state of every continued slice that differs from its guess."""
    by_pid: dict = {}
    for r in summaries:
        by_pid.setdefault(r["_pid"], {})[r["outcome"]] = r
    exits, replays, prev_pid = {}, {}, None
    for pid in sorted(by_pid):
        first, last = by_pid[pid]["FIRST"], by_pid[pid]["LAST"]
        fi, card = first["info"], first["card_id"]
        prev = by_pid[prev_pid]["LAST"] if prev_pid is not None else None
        if prev is not None and prev["card_id"] == card and fi["known"] and fi["table"] is not None:
            enter = exits[(prev_pid, card)]
            fx = fi["table"][enter["status"]]
            cancel = fx["cancel"]
            exits[(pid, card)] = {
                "status": fx["exit"],
                "activated": enter["activated"] if enter["activated"] is not None else fx["first_active"],
                "cancelled": cancel[0] if cancel else enter["cancelled"],
                "reason": cancel[1] if cancel else enter["reason"],
                "updated": fx["applied"] if fx["applied"] is not None else enter["updated"]}
            if enter != fi["guess"]:
                replays[(pid, card)] = enter
        else:
            exits[(pid, card)] = fi["exit"]
        if last["card_id"] != card:
            exits[(pid, last["card_id"])] = last["info"]["exit"]
        prev_pid = pid
    return replays


def chunked_status_replay(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Status replay that splits cards with many requests over partitions (see above)."""
    import json
    from cardlake.session import work_root

    spark = events.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["card_id", "order_micros", "kind", "request_id"]
    ranged = (events.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    ranged = fix_partitions(ranged)
    first = reuse(ranged.mapInArrow(status_chunked_partition({}), CHUNK_OUTPUT_DDL))
    rows = first.filter(F.col("kind") == SUMMARY_KIND).select("_pid", "card_id", "outcome", "source").collect()
    summaries = [{"_pid": r["_pid"], "card_id": r["card_id"], "outcome": r["outcome"],
                  "info": json.loads(r["source"])} for r in rows]
    replays = chain_status_slices(summaries)
    chunked_status_replay.last_run = {"partitions": n, "replayed": len(replays)}
    cols = [f.split()[0] for f in OUTPUT_DDL.split(", ")]
    decided = first.filter(F.col("kind") != SUMMARY_KIND)
    if not replays:
        return decided.select(*cols)
    keys = spark.createDataFrame([(p, c) for p, c in replays], "_pid int, card_id string")
    again = (ranged.join(F.broadcast(keys), ["_pid", "card_id"], "left_semi")
             .mapInArrow(status_chunked_partition(replays), CHUNK_OUTPUT_DDL)
             .filter(F.col("kind") != SUMMARY_KIND))
    return (decided.join(F.broadcast(keys), ["_pid", "card_id"], "left_anti").select(*cols)
            .unionByName(again.select(*cols)))


# Preparing events -------------------------------------------------------------------------

def first_arrivals(requests: DataFrame, key: str = "request_id", arrival: str = "received_at") -> DataFrame:
    """One row per request id: the copy that arrived first (copies are otherwise equal)."""
    others = [c for c in requests.columns if c != key]
    return (requests.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.struct(arrival, *[c for c in others if c != arrival])).alias("_r"))
            .select(key, "_r.*"))


def parsed_auth_requests(auth_requests: DataFrame) -> DataFrame:
    """Distinct authorization requests with the amount parsed and omitted parameters defaulted."""
    return auth_request_projection(first_arrivals(auth_requests))


def auth_request_projection(r: DataFrame) -> DataFrame:
    """Parsed amount and defaults of authorization requests, row by row (usable on streams)."""
    return r.select(
        "request_id", "requested_at", "received_at", "card_id",
        F.col("amount").alias("amount_text"),
        parse_amount("amount").alias("amount"),
        amount_valid("amount").alias("amount_valid"),
        F.coalesce("transaction_type", F.lit("PURCHASE")).alias("transaction_type"),
        F.coalesce("status", F.lit("AUTHORIZED")).alias("status"),
        "merchant_name", "merchant_id", "merchant_category_code", "authorization_code",
        F.coalesce("is_online", F.lit(False)).alias("is_online"),
        F.coalesce("is_international", F.lit(False)).alias("is_international"),
        F.coalesce("is_contactless", F.lit(False)).alias("is_contactless"),
        F.coalesce("installments", F.lit(1).cast("smallint")).alias("installments"),
    )


# Transaction columns a request supplies; their declared rules are checked before insert.
REQUEST_TRANSACTION_COLUMNS = {"authorization_code", "transaction_type", "amount", "merchant_name",
                               "merchant_id", "merchant_category_code", "status", "installments"}


def transaction_rule(requests: DataFrame):
    """First declared rule of the transaction row that a request breaks, or null."""
    rules = [(name, cond) for name, cond in row_rules("card_transactions", ["required", "width", "enum", "range"])
             if name.split(":", 1)[1] in REQUEST_TRANSACTION_COLUMNS]
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def card_state(cards: DataFrame) -> DataFrame:
    return cards.select("card_id", F.lit(True).alias("card_found"), F.col("status").alias("card_status"),
                        F.unix_micros("activated_at").alias("activated_at"),
                        F.unix_micros("cancelled_at").alias("cancelled_at"),
                        "cancellation_reason", F.unix_micros("updated_at").alias("updated_at"))


def account_state(accounts: DataFrame) -> DataFrame:
    """The account a card's requests settle on: the card's lowest account_id."""
    cols = ["account_id", "available_balance", "pending_amount", "balance", "credit_limit"]
    return (accounts.groupBy("card_id").agg(F.min_by(F.struct(*cols), F.col("account_id")).alias("a"))
            .select("card_id", F.lit(True).alias("account_found"), "a.account_id",
                    to_cents("a.available_balance").alias("available"), to_cents("a.pending_amount").alias("pending"),
                    to_cents("a.balance").alias("balance"), to_cents("a.credit_limit").alias("credit_limit")))


def limit_state(limits: DataFrame) -> DataFrame:
    """Limits applied by the checks (lowest limit_id) and the strictest single limit, used by the guard."""
    cols = ["single_transaction_limit", "daily_purchase_limit", "online_transaction_limit"]
    return (limits.groupBy("card_id")
            .agg(F.min_by(F.struct(*cols), F.col("limit_id")).alias("l"),
                 F.min("single_transaction_limit").alias("guard_single"))
            .select("card_id", to_cents("l.single_transaction_limit").alias("single_limit"),
                    to_cents("l.daily_purchase_limit").alias("daily_limit"),
                    to_cents("l.online_transaction_limit").alias("online_limit"),
                    to_cents("guard_single").alias("guard_single")))


def spend_on_request_days(parsed: DataFrame, transactions: DataFrame) -> DataFrame:
    """`daily_spend` from the first to the last day of the requests; the scan skips the rest of the history."""
    first, last = parsed.agg(F.min(utc_date("requested_at")), F.max(utc_date("requested_at"))).first()
    if first is None:
        return daily_spend(transactions.limit(0))
    return daily_spend(transactions.filter((F.col("authorized_at") >= utc_timestamp(first.isoformat()))
                                           & (F.col("authorized_at") < utc_timestamp((last + timedelta(days=1)).isoformat()))))


def auth_events(parsed: DataFrame, spent: DataFrame, order_by: str = "requested_at") -> DataFrame:
    """Authorization requests as replay events, with the allowance already used on their day from `spent`."""
    seed = spent.select("card_id", "transaction_type", F.col("spend_date").alias("_day"), to_cents("spend_amount").alias("seed"))
    ev = parsed.select(
        F.lit(AUTH_EVENT).alias("kind"), "request_id", "card_id",
        F.unix_micros(order_by).alias("order_micros"),
        utc_date("requested_at").alias("_day"),
        F.unix_micros("requested_at").alias("requested_micros"),
        to_cents("amount").alias("amount"), "amount_valid", "transaction_type", "status", "is_online",
        transaction_rule(parsed).alias("static_rule"))
    return (ev.join(seed, ["card_id", "transaction_type", "_day"], "left")
            .withColumn("day", F.unix_date("_day")).drop("_day"))


# Status requests --------------------------------------------------------------------------

def block_verdicts(card_requests: DataFrame) -> DataFrame:
    """Block requests validated and mapped to their target status; the card is not looked up."""
    blocks = card_requests.filter(F.col("kind") == "BLOCK")
    btype = F.coalesce("block_type", F.lit("TEMPORARY"))
    initiator = F.coalesce("initiated_by", F.lit("CUSTOMER"))
    code = (F.when(~btype.isin("TEMPORARY", "FRAUD"), F.lit(51000))
            .when((initiator == "CUSTOMER") & (btype == "FRAUD"), F.lit(51001)))
    target = F.when(code.isNull(), F.when(btype == "TEMPORARY", F.lit("BLOCKED_TEMPORARY"))
                    .otherwise(F.lit("BLOCKED_FRAUD")))
    return blocks.select("request_id", "card_id",
                         F.when(code.isNull(), F.lit("MAPPED")).otherwise(F.lit("REJECTED")).alias("outcome"),
                         code.cast("int").alias("error_code"), target.alias("target_status"))


# History-row columns a status request supplies, checked against their declared rules.
HISTORY_RULE_COLUMNS = {"initiated_by", "channel", "reason", "operator_id"}


def status_requests(card_requests: DataFrame) -> DataFrame:
    """STATUS and BLOCK requests with defaults filled and block requests mapped to a target status."""
    rows = card_requests.filter(F.col("kind").isin("STATUS", "BLOCK"))
    is_block = F.col("kind") == "BLOCK"
    btype = F.coalesce("block_type", F.lit("TEMPORARY"))
    initiated = F.coalesce("initiated_by", F.when(is_block, F.lit("CUSTOMER")).otherwise(F.lit("SYSTEM")))
    block_code = (F.when(~btype.isin("TEMPORARY", "FRAUD"), F.lit(51000))
                  .when((initiated == "CUSTOMER") & (btype == "FRAUD"), F.lit(51001)))
    target = F.when(is_block, F.when(btype == "TEMPORARY", F.lit("BLOCKED_TEMPORARY"))
                    .when(btype == "FRAUD", F.lit("BLOCKED_FRAUD"))).otherwise(F.col("new_status"))
    return rows.select(
        "request_id", "requested_at", "received_at", "card_id", "kind", "reason", "operator_id",
        initiated.alias("initiated_by"),
        F.coalesce("channel", F.when(is_block, F.lit("APP")).otherwise(F.lit("API"))).alias("channel"),
        F.when(is_block, block_code).cast("int").alias("pre_code"),
        F.when(is_block & block_code.isNotNull(), F.lit("block_cards")).alias("pre_source"),
        target.alias("target"))


def history_rule(requests: DataFrame):
    rules = [(name, cond) for name, cond in row_rules("card_status_history", ["width", "enum"])
             if name.split(":", 1)[1] in HISTORY_RULE_COLUMNS]
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def status_events(requests: DataFrame, order_by: str = "requested_at") -> DataFrame:
    return requests.select(
        F.lit(STATUS_EVENT).alias("kind"), "request_id", "card_id",
        F.unix_micros(order_by).alias("order_micros"),
        F.unix_micros("requested_at").alias("requested_micros"),
        "pre_code", "pre_source", "target", "reason", history_rule(requests).alias("static_rule"))


# Running a replay -------------------------------------------------------------------------

def attach_state(events: DataFrame, cards: DataFrame, accounts: DataFrame | None,
                 limits: DataFrame | None) -> DataFrame:
    """Give every event its card's starting state; accounts and limits are optional.

    The state is put together with one row per card first, so the events are joined only once.
    """
    state = card_state(cards)
    if accounts is not None:
        state = state.join(account_state(accounts), "card_id", "left")
    if limits is not None:
        state = state.join(limit_state(limits), "card_id", "left")
    ev = events.join(state, "card_id", "left")
    return ev.select(*[F.col(c) if c in ev.columns else F.lit(None).alias(c) for c in EVENT_COLUMNS]) \
        .selectExpr(*[f"cast({f.split()[0]} as {f.split()[1]}) as {f.split()[0]}" for f in EVENT_SCHEMA.split(", ")])


def replay(events: DataFrame) -> DataFrame:
    """Decide every event in per-card order; one output row per event."""
    ordered = (events.repartition("card_id")
               .sortWithinPartitions("card_id", "order_micros", "kind", "request_id"))
    return ordered.mapInArrow(replay_partition, OUTPUT_DDL)


def money_columns(decided: DataFrame) -> list:
    return [from_cents("available").alias("available_balance"), from_cents("pending").alias("pending_amount"),
            from_cents("balance").alias("balance")]
