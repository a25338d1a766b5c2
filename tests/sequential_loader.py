"""A deliberately naive warehouse loader used as the reference in tests.

It applies deliveries one at a time in plain Python, exactly as the loading
rules read: pick one row per key and delivery, compare with the current version,
close and open versions, translate keys, find the version valid on the sale date,
and match re-sent lines against stored ones. It shares no code with the Spark
plans beyond the clean tables it starts from.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

FIRST_RUN = dt.date(2024, 1, 2)
OPEN_END = dt.date(9999, 12, 31)
EPOCH = dt.date(1900, 1, 1)


def run_date(b: int) -> dt.date:
    return FIRST_RUN + dt.timedelta(days=7 * (b - 1))


def _nulls_first(values) -> tuple:
    return tuple((0,) if v is None else (1, v) for v in values)


def pick_last(rows: list[dict]) -> dict:
    """Latest landing, then the greatest delivered values (NULL smallest)."""
    return max(rows, key=lambda r: _nulls_first(r["_delivered"]))


def money(v) -> str:
    return "NULL" if v is None else str(Decimal(v).quantize(Decimal("0.01")))


def fingerprint(q, p, g, d, n) -> str:
    return hashlib.md5("|".join(money(x) for x in (q, p, g, d, n)).encode()).hexdigest()


def age_calendar(birth, at):
    if birth is None:
        return None
    return at.year - birth.year - (1 if (at.month, at.day) < (birth.month, birth.day) else 0)


def age_days(birth, at):
    if birth is None:
        return None
    return int((at - birth).days / 365.25)


class SequentialWarehouse:
    def __init__(self):
        self.dims = {"store": defaultdict(list), "product": defaultdict(list),
                     "customer": defaultdict(list)}
        self.maps = {"customer": {}, "product": {}}
        self.fact: list[dict] = []
        self.actions: list[tuple] = []
        self.classified: list[dict] = []
        self.ticket_split: list[tuple] = []

    # -- dimensions ---------------------------------------------------------------

    @staticmethod
    def _rows_by(rows, key):
        grouped = defaultdict(list)
        for r in rows:
            grouped[r[key]].append(r)
        return {k: pick_last(v) for k, v in grouped.items()}

    def _store_attrs(self, r):
        return {"surface_m2": r["surface_m2"], "city": r["city"] or "Desconocido",
                "province": r["province"] or "Desconocido", "opening_date": r["opening_date"]}

    def _product_attrs(self, r):
        return {"category_name": r["category_name"] or "Desconocido",
                "unit_cost": r["unit_cost"], "list_price": r["list_price"]}

    def _customer_attrs(self, r):
        return {"city": r["city"] or "No Informado", "province": r["province"] or "No Informado",
                "registration_date": r["registration_date"], "birth_date": r["birth_date"]}

    @staticmethod
    def _changed(dim, cur, new):
        if dim == "product":
            def diff(c):
                return abs((new[c] or 0) - (cur[c] or 0)) > Decimal("0.01")
            return (diff("unit_cost") or diff("list_price")
                    or cur["category_name"].strip() != new["category_name"].strip())
        tracked = ["surface_m2", "city", "province"] if dim == "store" else ["city", "province"]
        return any(cur[c] != new[c] for c in tracked)

    def _apply_dim(self, dim, rows, key, b, initial):
        attrs = {"store": self._store_attrs, "product": self._product_attrs,
                 "customer": self._customer_attrs}[dim]
        r_b = run_date(b)
        for k, r in self._rows_by(rows, key).items():
            a = attrs(r)
            versions = self.dims[dim][k]
            if not versions:
                if dim == "store":
                    vf = a["opening_date"] or EPOCH
                elif dim == "product":
                    vf = EPOCH if initial else r_b
                else:
                    vf = a["registration_date"] or EPOCH
                versions.append({**a, "valid_from": vf, "valid_to": None, "start": b})
                if not initial:
                    self.actions.append((dim, b, k, "insert", vf, None))
                continue
            cur = versions[-1]
            if self._changed(dim, cur, a):
                cur["valid_to"] = r_b
                self.actions.append((dim, b, k, "close", cur["valid_from"], r_b))
                versions.append({**a, "valid_from": r_b, "valid_to": None, "start": b})
                self.actions.append((dim, b, k, "open", r_b, None))

    # -- one delivery -----------------------------------------------------------------

    def apply(self, b: int, clean: dict[str, list[dict]], initial: bool):
        def of(name):
            return [r for r in clean[name] if r["batch_id"] == b]

        self._apply_dim("customer", of("clean_customers"), "customer_code", b, initial)
        self._apply_dim("product", of("clean_products"), "sku", b, initial)
        self._apply_dim("store", of("clean_stores"), "store_id", b, initial)
        for r in self._rows_by(of("clean_customers"), "customer_id").values():
            self.maps["customer"][r["customer_id"]] = r["customer_code"]
        for r in self._rows_by(of("clean_products"), "product_id").values():
            self.maps["product"][r["product_id"]] = r["sku"]

        heads = [h for h in of("clean_orders") if h["order_date"] is not None]
        by_order = defaultdict(list)
        for h in heads:
            by_order[h["order_id"]].append(h)
        delta = []
        for line in of("clean_order_lines"):
            for h in by_order.get(line["order_id"], []):
                delta.append(self._fact_row(b, line, h, initial))
        self._upsert(b, delta)

    def _version(self, dim, key, d, initial):
        if key is None:
            return None
        for v in self.dims[dim].get(key, []):
            if initial:
                if v["valid_to"] is None:
                    return v
            elif v["valid_from"] <= d < (v["valid_to"] or OPEN_END):
                return v
        return None

    def _fact_row(self, b, line, head, initial):
        d = head["order_date"]
        sku = self.maps["product"].get(line["product_id"])
        code = self.maps["customer"].get(head["customer_id"])
        vs = self._version("store", head["store_id"], d, initial)
        vp = self._version("product", sku, d, initial)
        vc = self._version("customer", code, d, initial)
        q, p = line["quantity"], line["unit_price"]
        g = (q * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        disc = line["discount_amount"] if line["discount_amount"] is not None else Decimal("0.00")
        n = line["net_amount"]
        return {
            "batch_id": b, "ticket": line["order_id"], "line_seq": line["order_detail_id"],
            "date_sk": d.year * 10000 + d.month * 100 + d.day,
            "store_id": head["store_id"] if vs else -1, "store_valid_from": vs and vs["valid_from"],
            "sku": sku if vp else "N/A", "product_valid_from": vp and vp["valid_from"],
            "customer_code": code if vc else "N/A", "customer_valid_from": vc and vc["valid_from"],
            "quantity": q, "unit_price": p, "gross_amount": g, "discount_amount": disc,
            "net_amount": n, "row_hash": fingerprint(q, p, g, disc, n), "last_updated": b,
        }

    @staticmethod
    def _vkey(r):
        return tuple(r[c] for c in ("store_id", "store_valid_from", "sku", "product_valid_from",
                                    "customer_code", "customer_valid_from"))

    def _upsert(self, b, delta):
        stored_tickets = defaultdict(list)
        for s in self.fact:
            stored_tickets[s["ticket"]].append(s)
        by_ticket = defaultdict(list)
        for r in delta:
            by_ticket[r["ticket"]].append(r)
        new_stored = []
        for t, lines in by_ticket.items():
            stored = stored_tickets.get(t, [])
            self.ticket_split.append((b, t, "known" if stored else "new", len(stored)))
            if not stored:
                for r in lines:
                    new_stored.append(dict(r))
                    self.classified.append({**r, "action": "insert"})
                continue
            groups = defaultdict(list)
            for r in lines:
                groups[self._vkey(r)].append(r)
            for v, rows in groups.items():
                rows.sort(key=lambda r: r["line_seq"])
                cands = sorted((s for s in stored if self._vkey(s) == v),
                               key=lambda s: (s["line_seq"], s["_id"]))
                for k, r in enumerate(rows):
                    if k < len(cands):
                        s = cands[k]
                        if s["row_hash"] != r["row_hash"]:
                            self.classified.append({**r, "action": "update", "old_hash": s["row_hash"]})
                            for m in ("quantity", "unit_price", "gross_amount", "discount_amount",
                                      "net_amount", "row_hash"):
                                s[m] = r[m]
                            s["last_updated"] = b
                        else:
                            self.classified.append({**r, "action": "unchanged"})
                    else:
                        new_stored.append(dict(r))
                        self.classified.append({**r, "action": "append"})
        for r in new_stored:
            r["_id"] = (r["batch_id"], r["line_seq"], len(self.fact))
            self.fact.append(r)


def load_sequentially(clean: dict[str, list[dict]], batches: list[int]) -> SequentialWarehouse:
    wh = SequentialWarehouse()
    for i, b in enumerate(sorted(batches)):
        wh.apply(b, clean, initial=(i == 0))
    return wh
