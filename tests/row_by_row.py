"""A brute-force reference ledger for tests. It recomputes account state from the full history for every row."""

from collections import defaultdict
from decimal import Decimal, localcontext

# Sign of the change to the (available, held) balances for each kind of applied transaction.
BALANCE_EFFECTS = {
    "deposit": (1, 0),
    "withdraw": (-1, 0),
    "dispute": (-1, 1),
    "resolve": (1, -1),
    "chargeback": (0, -1),
}
BALANCE_COLUMNS = ("available", "held", "total", "locked")


def journal(
    rows: list[dict], opening_by_client: dict[int, dict] | None = None
) -> list[dict]:
    """Build journal entries from rows already sorted by effective time."""
    histories = defaultdict(list)
    with localcontext(prec=40):
        for row in rows:
            history, opening = histories[row["client"]], (opening_by_client or {}).get(
                row["client"]
            )
            entry = {**row, "pos": len(history) + 1, "moved": Decimal(0)}
            if opening or any(
                transaction["kind"] == "deposit" for transaction in [*history, row]
            ):
                entry |= _decide_outcome(
                    row, history, _compute_balances(history, opening)
                )
                entry |= _compute_balances([*history, entry], opening)
            else:
                entry |= {"outcome": "no_account", **dict.fromkeys(BALANCE_COLUMNS)}
            history.append(entry)
    return [entry for history in histories.values() for entry in history]


def accounts(entries: list[dict]) -> dict[int, tuple]:
    """Return each account's balances after its last entry."""
    return {
        e["client"]: tuple(e[name] for name in BALANCE_COLUMNS)
        for e in entries
        if e["outcome"] != "no_account"
    }


def _compute_balances(entries: list[dict], opening: dict | None) -> dict:
    opening = opening or {"available": Decimal(0), "held": Decimal(0), "locked": False}
    applied = [entry for entry in entries if entry["outcome"] == "applied"]
    available = opening["available"] + sum(
        BALANCE_EFFECTS[entry["kind"]][0] * entry["moved"] for entry in applied
    )
    held = opening["held"] + sum(
        BALANCE_EFFECTS[entry["kind"]][1] * entry["moved"] for entry in applied
    )
    locked = opening["locked"] or any(
        entry["kind"] == "chargeback" for entry in applied
    )
    return {
        "available": available,
        "held": held,
        "total": available + held,
        "locked": locked,
    }


def _decide_outcome(row: dict, history: list[dict], prior_balances: dict) -> dict:
    kind = row["kind"]
    tx_entries = [
        entry
        for entry in history
        if entry["outcome"] == "applied" and entry["tx"] == row["tx"]
    ]
    deposit_amounts = [
        entry["moved"] for entry in tx_entries if entry["kind"] == "deposit"
    ]
    is_disputed = sum(BALANCE_EFFECTS[entry["kind"]][1] for entry in tx_entries) > 0
    is_transfer = kind in ("deposit", "withdraw")
    rejection_checks = {
        "account_locked": is_transfer and prior_balances["locked"],
        "duplicate_tx": is_transfer
        and any(entry["kind"] == kind for entry in tx_entries),
        "non_positive_amount": is_transfer and row["amount"] <= 0,
        "insufficient_funds": kind == "withdraw"
        and row["amount"] > prior_balances["available"],
        "already_disputed": kind == "dispute" and is_disputed,
        "unknown_deposit": kind == "dispute" and not deposit_amounts,
        "not_disputed": kind in ("resolve", "chargeback") and not is_disputed,
    }
    for outcome, is_rejected in rejection_checks.items():
        if is_rejected:
            return {"outcome": outcome}
    return {
        "outcome": "applied",
        "moved": row["amount"] if is_transfer else deposit_amounts[0],
    }
