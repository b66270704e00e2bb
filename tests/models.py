"""One-at-a-time Python models of the sequential changes, used as brute-force checks.

They read the stored tables with pandas and apply the requests in seq order,
exactly as a single-row API would, with no cleverness.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd

AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$")
INT = re.compile(r"^\s*[+-]?\d+\s*$")


def _read(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _body(text):
    try:
        b = json.loads(text)
    except (TypeError, ValueError):
        return None
    return b if isinstance(b, dict) else None


def _text(v):
    """A body value as the text Spark's map<string,string> parse gives."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _absent(v) -> bool:
    return v is None or v == ""


def _as_int(v):
    t = _text(v)
    return int(t) if t is not None and INT.match(t) else None


def _ts(v):
    t = _text(v)
    if t is None or not ISO.match(t):
        return None
    try:
        return dt.datetime.fromisoformat(t.replace(" ", "T"))
    except ValueError:
        return None


def _overlaps(s1, e1, s2, e2) -> bool:
    return s1 < e2 and s2 < e1


def model_bookings(data_dir: str) -> dict[int, str | None]:
    """seq -> reason (None when accepted) for every booking request."""
    w = _read(data_dir, "write_requests").sort_values("seq")
    users = _read(data_dir, "users")
    ids = set(users["id"])
    patients = set(users[(users["role"] == "patient") & users["is_deleted"].eq(False)]["id"])
    a = _read(data_dir, "appointments").drop_duplicates("id")
    a = a[a["status"].notna() & (a["status"] != "cancelled")]
    calendar: dict[str, list[tuple]] = {}
    for r in a.itertuples():
        start = r.appointment_time.to_pydatetime()
        if pd.isna(r.duration_minutes):
            calendar.setdefault(r.doctor_id, []).append((start, None))
        elif r.duration_minutes > 0:
            calendar.setdefault(r.doctor_id, []).append((start, start + dt.timedelta(minutes=int(r.duration_minutes))))
    out = {}
    for r in w[w["route"] == "POST /appointments"].itertuples():
        b = _body(r.body) or {}
        patient = _text(b.get("patient_id"))
        start = _ts(b.get("appointment_time")) if not _absent(_text(b.get("appointment_time"))) else None
        given = _as_int(b.get("duration_minutes"))
        if _absent(patient) or start is None:
            out[r.seq] = "missing_field"
            continue
        if r.actor_id not in ids:
            out[r.seq] = "bad_actor"
            continue
        if given is not None and given < 0:
            out[r.seq] = "bad_duration"
            continue
        if patient not in patients:
            out[r.seq] = "patient_not_found"
            continue
        end = start + dt.timedelta(minutes=given or 30)
        held = calendar.get(r.actor_id, [])
        if any((e is None and s < end) or (e is not None and _overlaps(start, end, s, e)) for s, e in held):
            out[r.seq] = "slot_taken"
        elif start < AS_OF:
            out[r.seq] = "past"
        elif patient == r.actor_id:
            out[r.seq] = "same_person"
        else:
            out[r.seq] = None
            stored = 30 if given is None else given
            if stored > 0:
                calendar.setdefault(r.actor_id, []).append((start, start + dt.timedelta(minutes=stored)))
    return out


def model_registrations(data_dir: str) -> dict[int, str | None]:
    """seq -> reason (None when accepted) for every registration request."""
    w = _read(data_dir, "write_requests").sort_values("seq")
    users = _read(data_dir, "users")
    phones, emails = set(users["phone"].dropna()), set(users["email"].dropna())
    specs = set(_read(data_dir, "specializations")["id"])
    out = {}
    for r in w[w["route"] == "POST /auth/register"].itertuples():
        b = _body(r.body)
        f = {k: (None if b is None else _text(b.get(k)))
             for k in ("full_name", "phone", "role", "email", "specialization_id")}
        f = {k: (None if _absent(v) else v) for k, v in f.items()}
        if b is None or f["full_name"] is None or f["phone"] is None or f["role"] is None:
            out[r.seq] = "missing_field"
        elif f["role"] not in ("patient", "doctor"):
            out[r.seq] = "bad_role"
        elif f["role"] == "doctor" and f["specialization_id"] is None:
            out[r.seq] = "no_specialty"
        elif f["phone"] in phones or (f["email"] is not None and f["email"] in emails):
            out[r.seq] = "taken"
        elif f["email"] is None:
            out[r.seq] = "missing_email"
        elif f["specialization_id"] is not None and _as_int(f["specialization_id"]) not in specs:
            out[r.seq] = "bad_specialty"
        else:
            out[r.seq] = None
            phones.add(f["phone"])
            emails.add(f["email"])
    return out


def model_profiles(data_dir: str) -> dict[int, str | None]:
    """seq -> reason for every profile update, applied one at a time."""
    w = _read(data_dir, "write_requests").sort_values("seq")
    users = _read(data_dir, "users")
    current = dict(zip(users["id"], users["phone"]))
    out = {}
    for r in w[w["route"] == "PUT /settings/profile"].itertuples():
        if r.actor_id not in current:
            out[r.seq] = "not_found"
            continue
        b = _body(r.body) or {}
        name, phone, dob = (_text(b.get(k)) for k in ("full_name", "phone", "date_of_birth"))
        if _absent(name) or _absent(phone):
            out[r.seq] = "missing_field"
        elif any(u != r.actor_id and p == phone for u, p in current.items()):
            out[r.seq] = "phone_taken"
        elif not _absent(dob) and not _valid_date(dob):
            out[r.seq] = "bad_date"
        else:
            out[r.seq] = None
            current[r.actor_id] = phone
    return out


def _valid_date(text: str) -> bool:
    if not re.match(r"^\d{4}-\d{2}-\d{2}$", text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def model_patches(data_dir: str) -> dict[int, tuple]:
    """seq -> (reason, time, duration, notes, status after) for every appointment patch."""
    w = _read(data_dir, "write_requests").sort_values("seq")
    a = _read(data_dir, "appointments").drop_duplicates("id")
    state = {int(r.id): dict(doctor=r.doctor_id, t=r.appointment_time.to_pydatetime(),
                             d=None if pd.isna(r.duration_minutes) else int(r.duration_minutes),
                             status=r.status, notes=r.notes) for r in a.itertuples()}
    by_doctor: dict[str, list[int]] = {}
    for i, s in state.items():
        by_doctor.setdefault(s["doctor"], []).append(i)

    def given(v):
        return None if v is None or v == "" or (v == 0 and not isinstance(v, str)) else _text(v)

    def blocks(o, s, e):
        if o["status"] is None or o["status"] == "cancelled":
            return False
        if o["d"] is None:
            return o["t"] < e
        return o["d"] > 0 and o["t"] < e and s < o["t"] + dt.timedelta(minutes=o["d"])

    out = {}
    for r in w[w["route"] == "PATCH /appointments/:id"].itertuples():
        tid = _as_int(r.target_id) if r.target_id is not None and re.match(r"^[+-]?\d+$", r.target_id) else None
        cur = state.get(tid)
        if cur is None or cur["doctor"] != r.actor_id:
            out[r.seq] = ("not_found", None, None, None, None)
            continue
        b = _body(r.body) or {}
        new_t = _ts(given(b.get("appointment_time")))
        new_d = _as_int(given(b.get("duration_minutes")))
        reason = None
        probe = _as_int(b.get("duration_minutes")) or 30
        if given(b.get("appointment_time")) is not None and new_t is None:
            reason = "bad_time"
        elif new_t is not None and probe < 0:
            reason = "bad_duration"
        elif new_t is not None:
            end = new_t + dt.timedelta(minutes=probe)
            if any(j != tid and blocks(state[j], new_t, end) for j in by_doctor[cur["doctor"]]):
                reason = "slot_taken"
        status = given(b.get("status")) or cur["status"]
        t = new_t or cur["t"]
        if reason is None and status not in (None, "scheduled", "completed", "cancelled"):
            reason = "bad_status"
        if reason is None and t < AS_OF:
            reason = "past"
        if reason is None:
            cur.update(t=t, status=status, d=cur["d"] if new_d is None else new_d,
                       notes=given(b.get("notes")) or cur["notes"])
            out[r.seq] = (None, cur["t"], cur["d"], cur["notes"], cur["status"])
        else:
            out[r.seq] = (reason, None, None, None, None)
    return out


def _malformed(r, b) -> str | None:
    """The reason that makes a request malformed whatever the tables hold."""
    if b is None:
        return "bad_body"
    if r.route != "POST /auth/register" and not re.fullmatch(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", r.actor_id or ""):
        return "no_actor"
    numbered = re.search(r"/(appointments|records|notifications)/:id", r.route) and r.route != "PUT /appointments/:id"
    if numbered and not re.fullmatch(r"[+-]?\d+", r.target_id or ""):
        return "bad_target"
    needed = {"POST /appointments": ("patient_id", "appointment_time"), "POST /records": ("patient_id",),
              "PATCH /appointments/:id/status": ("status",), "POST /auth/register": ("full_name", "phone", "role")}
    if any(_absent(b.get(k)) for k in needed.get(r.route, ())):
        return "missing_field"
    status, kind, role = b.get("status"), b.get("record_type"), b.get("role")
    statuses, kinds = ("scheduled", "completed", "cancelled"), ("diagnosis", "prescription", "test")
    if ((r.route.startswith("PATCH /appointments") and not _absent(status) and status not in statuses)
            or (r.route == "POST /records" and kind not in kinds)
            or (r.route == "PUT /records/:id" and not _absent(kind) and kind not in kinds)
            or (r.route == "POST /auth/register" and (role not in ("patient", "doctor") or (
                role == "doctor" and _absent(b.get("specialization_id")))))):
        return "bad_value"
    return None


def model_log(data_dir: str, log: str) -> tuple[dict[int, tuple], dict[str, dict]]:
    """All routes applied one at a time: seq -> (accepted, reason, audited, operation, changed_by), and the final state."""
    users = {u.id: dict(phone=u.phone, role=u.role, active=None if pd.isna(u.is_active) else bool(u.is_active),
                        deleted=None if pd.isna(u.is_deleted) else bool(u.is_deleted))
             for u in _read(data_dir, "users").itertuples()}
    emails = set(_read(data_dir, "users")["email"])
    specs = set(_read(data_dir, "specializations")["id"])
    visits = {a.id: dict(doctor=a.doctor_id, t=a.appointment_time.to_pydatetime(), status=a.status, notes=a.notes,
                         d=None if pd.isna(a.duration_minutes) else int(a.duration_minutes))
              for a in _read(data_dir, "appointments").drop_duplicates("id").itertuples()}
    stored_users, stored_visits = list(users), list(visits)
    records = {m.id: [m.doctor_id, not pd.isna(m.is_deleted) and not m.is_deleted]
               for m in _read(data_dir, "medical_records").itertuples()}
    messages = {n.id: n.user_id for n in _read(data_dir, "notifications").itertuples()}
    settings = set(_read(data_dir, "system_settings")["key"])

    def taken(doctor, start, minutes, own=None):
        end = start + dt.timedelta(minutes=minutes)
        return any(i != own and v["doctor"] == doctor and v["status"] not in (None, "cancelled") and v["t"] < end and (
            v["d"] is None or (v["d"] > 0 and v["t"] + dt.timedelta(minutes=v["d"]) > start)) for i, v in visits.items())

    def judge(r, b):
        route, me, target = r.route, r.actor_id, r.target_id
        number = int(target) if re.fullmatch(r"[+-]?\d+", target or "") else None
        given = {k: None if v is None or v == "" or (v == 0 and not isinstance(v, str)) else _text(v) for k, v in b.items()}
        if "/admin/" in route and r.actor_role != "admin":
            return "forbidden"
        if route == "POST /auth/register":
            phone, email, spec = (b.get(k) or None for k in ("phone", "email", "specialization_id"))
            if any(u["phone"] == phone for u in users.values()) or email in emails:
                return "taken"
            if email is None:
                return "missing_email"
            if spec is not None and _as_int(spec) not in specs:
                return "bad_specialty"
            users[("new", r.seq)] = dict(phone=phone, role=None, active=True, deleted=False)
            emails.add(email)
        elif route == "PUT /settings/profile":
            if me not in users:
                return "not_found"
            if _absent(b.get("full_name")) or _absent(b.get("phone")):
                return "missing_field"
            if any(u["phone"] == b["phone"] for i, u in users.items() if i != me):
                return "phone_taken"
            if not _absent(b.get("date_of_birth")) and not _valid_date(b["date_of_birth"]):
                return "bad_date"
            users[me]["phone"] = b["phone"]
        elif route == "PATCH /admin/users/:id/toggle":
            if target not in users or users[target]["role"] == "admin":
                return "not_found"
            was = users[target]["active"]
            users[target]["active"] = None if was is None else not was
        elif route == "DELETE /settings/account":
            if me not in users:
                return "not_found"
            users[me].update(active=False, deleted=True)
        elif route == "POST /appointments":
            start, minutes, patient = _ts(b["appointment_time"]), _as_int(b.get("duration_minutes")), b["patient_id"]
            if start is None:
                return "missing_field"
            if me not in users:
                return "bad_actor"
            if minutes is not None and minutes < 0:
                return "bad_duration"
            if patient not in users or users[patient]["role"] != "patient" or users[patient]["deleted"] is not False:
                return "patient_not_found"
            if taken(me, start, minutes or 30):
                return "slot_taken"
            if start < AS_OF:
                return "past"
            if patient == me:
                return "same_person"
            visits[("new", r.seq)] = dict(doctor=me, t=start, d=30 if minutes is None else minutes, status="scheduled",
                                          notes=b.get("notes"))
        elif route in ("PATCH /appointments/:id", "PATCH /appointments/:id/status", "DELETE /appointments/:id"):
            v = visits.get(number)
            if v is None or v["doctor"] != me:
                return "not_found"
            new = dict(v)
            if route == "DELETE /appointments/:id":
                if v["status"] != "scheduled":
                    return "not_scheduled"
                new["status"] = "cancelled"
            elif route.endswith("/status"):
                new["status"] = b["status"]
            else:
                if given.get("appointment_time") is not None:
                    new["t"], minutes = _ts(given["appointment_time"]), _as_int(b.get("duration_minutes")) or 30
                    if new["t"] is None:
                        return "bad_time"
                    if minutes < 0:
                        return "bad_duration"
                    if taken(me, new["t"], minutes, number):
                        return "slot_taken"
                new["d"] = v["d"] if _as_int(given.get("duration_minutes")) is None else _as_int(given["duration_minutes"])
                new["notes"], new["status"] = given.get("notes") or v["notes"], given.get("status") or v["status"]
                if new["status"] not in (None, "scheduled", "completed", "cancelled"):
                    return "bad_status"
            if new["t"] < AS_OF:
                return "past"
            visits[number] = new
        elif route == "POST /records":
            if me not in users:
                return "bad_actor"
            if b["patient_id"] not in users:
                return "patient_not_found"
        elif route in ("PUT /records/:id", "DELETE /records/:id"):
            if number not in records or records[number] != [me, True]:
                return "not_found"
            records[number][1] = route == "PUT /records/:id"
        elif route == "PATCH /notifications/:id/read":
            return None if number in messages and messages[number] == me else "not_found"
        elif route == "PUT /admin/settings/:key":
            return "no_value" if not target or "value" not in b else None
        elif route != "PATCH /notifications/read-all":
            return "unknown_route"
        return None

    out = {}
    for r in _read(data_dir, log).sort_values("seq").astype(object).itertuples():
        b = _body(r.body)
        reason = _malformed(r, b) or judge(r, b)
        area = re.search(r"auth|admin/users|settings/(?:profile|account)|records|admin/settings", r.route)
        if reason or not area:
            out[r.seq] = (reason is None, reason, None, None, None)
            continue
        table = {"records": "medical_records", "admin/settings": "system_settings"}.get(area[0], "users")
        new = r.route.startswith("POST") or (table == "system_settings" and r.target_id not in settings)
        settings.update([r.target_id] if table == "system_settings" else [])
        out[r.seq] = (True, None, table, "INSERT" if new else "UPDATE", None if area[0] == "auth" else r.actor_id)
    return out, {"users": {i: (users[i]["phone"], users[i]["active"], users[i]["deleted"]) for i in stored_users},
                 "visits": {i: tuple(visits[i][k] for k in ("t", "d", "status", "notes")) for i in stored_visits}}
