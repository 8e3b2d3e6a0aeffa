"""A small hand-built delivery history: three drops, a late drop and a replay of the first."""

from tests.feeds import assignment, at, event, subscription, ticket, user

D1, D2, LATE, REPLAY = "2026-03-01", "2026-03-05", "2026-03-07_late_arrivals", "2026-03-01_replay"


def drops():
    ev = [
        event("E1", "2026-03-01T09:00:00Z", "U1", "W1", "signup", D1),
        event("E2", "2026-03-01T10:00:00Z", "U1", "W1", "create_project", D1, project_id="P1"),
        event("E3", "2026-03-01T11:00:00Z", "U2", "W1", "upload_asset", D1, asset_type="image"),
        event("E4", "2026-03-01T12:00:00Z", "U3", "W2", "generate_asset", D1, asset_type="video"),
        event("E5", "2026-03-02T08:00:00+01:00", "U2", "W1", "publish", D1),
        event("E6", "not-a-date", "U2", "W1", "login", D1),
        event("E7", "2026-03-02T08:00:00Z", "U3", "W2", "Publish", D1),
        event("E8", "2026-03-05T08:00:00Z", "U4", "W3", "signup", D2),
        event("E8", "2026-03-05T08:00:00Z", "U4", "W3", "signup", D2),      # exact duplicate
        event("E9", "2026-03-05T09:00:00Z", "U4", "W3", "download_export", D2),
        event("E4", "2026-03-04T12:00:00Z", "U3", "W2", "publish", D2),       # correction moves E4
        event("E10", "2026-03-05T10:00:00Z", "U1", "W1", "publish", D2, event_value="4000000000"),
        event("E11", "2026-03-03T10:00:00Z", "U3", "W2", "generate_asset", LATE, landed=at("2026-03-07", 15)),
        event("E12", "2026-03-03T11:00:00Z", "U3", "W2", "publish", LATE, landed=at("2026-03-07", 15)),
        event("E2", "2026-03-01T10:00:00Z", "U1", "W1", "create_project", REPLAY, landed=at("2026-03-08"),
              project_id="P1"),
        event("E13", " ", "U1", "W1", "login", REPLAY, landed=at("2026-03-08")),
    ]
    users = [user("U1", "W1", D1, role="admin", email=" Ada@Example.com"),
             user("U2", "W1", D1), user("U3", "W2", D1, role="Editor"),
             user("U1", "W1", D2, role="owner"), user("U4", "W3", D2, is_enterprise="yes")]
    subs = [subscription("S1", "W1", "trial", mrr="0", batch=D1), subscription("S2", "W2", mrr="500", batch=D1),
            subscription("S1", "W1", "professional", mrr="799", batch=D2),
            subscription("S3", "W3", "pro", mrr="99", batch=D2)]
    exps = [assignment("EXP1", "U1", "W1", "control", batch=D1), assignment("EXP1", "U2", "W1", "variant_a", batch=D1),
            assignment("EXP2", "U3", "W2", "variant_b", "2026-03-02T00:00:00Z", batch=D1),
            assignment("EXP1", "U1", "W1", "control", "2026-03-05T00:00:00Z", batch=D2)]
    tickets = [ticket("T1", "Export is slow", batch=D1), ticket("T2", "Wrong invoice", status="open", batch=D1),
               ticket("T3", "Invite was fast,\n\"really\"", batch=D2, comment="call +1 555 0100"),
               ticket("T2", "Wrong invoice", status="resolved", batch=LATE, landed=at("2026-03-07", 15)),
               ticket("T4", "bad", priority="urgent", batch=LATE, landed=at("2026-03-07", 15))]
    return {"app_events": ev, "users_workspaces": users, "subscriptions": subs, "experiments": exps,
            "support_feedback": tickets}
