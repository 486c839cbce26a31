"""User accounts: profile reads, sign-up loads and login recording.

No operator here reads or writes credentials (password hashes, reset tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dukkan.functions.expressions import is_json_object, non_empty
from dukkan.functions.ranking import sequence_by
from dukkan.sources.requests import route

PROFILE_COLUMNS = ["id", "name", "email", "phone", "role", "company_name", "created_at"]


def user_profiles(users: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Profile records (no credentials) of the users listed in ``user_ids.user_id``."""
    wanted = user_ids.select(F.col("user_id").alias("id")).filter(F.col("id").isNotNull())
    return users.join(wanted, "id", "left_semi").select(*PROFILE_COLUMNS)


USER_PROFILES_SQL = """
SELECT id, name, email, phone, role, company_name, created_at AT TIME ZONE 'UTC' AS created_at
FROM shop_users
WHERE id IN (SELECT user_id FROM api_requests WHERE method = 'GET' AND path = '/api/auth/profile' AND user_id IS NOT NULL)
"""


_SIGNUP = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("companyName", T.StringType()),
])


def signup_requests(requests: DataFrame) -> DataFrame:
    """Logged sign-up requests (POST /api/auth/register), parsed; status codes are ignored."""
    reqs = route(requests, "POST", path="/api/auth/register")
    body = F.from_json("body", _SIGNUP)
    return reqs.select(
        "request_id", "ts", is_json_object(F.col("body")).alias("parsed"),
        body["name"].alias("name"), body["email"].alias("email"),
        body["phone"].alias("phone"), body["companyName"].alias("company_name"),
    )


def register_users(users: DataFrame, signups: DataFrame, id_base: int) -> tuple[DataFrame, DataFrame]:
    """Validate sign-ups in (ts, request_id) order and build the new accounts.

    Returns ``(outcomes, new_users)``. A sign-up needs a name and an email;
    the email is lower-cased (not trimmed) and must not equal a stored email
    (as stored, case-sensitive) or one accepted earlier in the batch. New
    accounts are customers, active, created at the request time, with ids
    from ``id_base + 1`` upward in request order; empty phone or company
    become null.
    """
    s = signups.withColumn("email_lc", F.lower("email"))
    valid = F.col("parsed") & non_empty(F.col("name")) & non_empty(F.col("email"))
    stored = users.select(F.col("email").alias("stored_email")).filter(F.col("stored_email").isNotNull()).distinct()
    s = s.join(stored, s["email_lc"] == stored["stored_email"], "left")
    # The first valid request per lower-cased email wins within the batch. The
    # winner is found by an aggregate (combined map-side), so a much-repeated
    # email never gathers all its rows in one window task.
    firsts = (
        s.filter(valid)
        .groupBy(F.col("email_lc").alias("f_email"))
        .agg(F.min_by("request_id", F.struct("ts", "request_id")).alias("first_request"))
    )
    s = s.join(firsts, s["email_lc"] == firsts["f_email"], "left")
    reason = (
        F.when(~valid, F.lit("invalid"))
        .when(F.col("stored_email").isNotNull() | (F.col("request_id") != F.col("first_request")), F.lit("duplicate"))
    )
    outcomes = s.select(
        "request_id", "ts", reason.alias("reason"),
        F.col("email_lc").alias("email"),
        F.when(non_empty(F.col("phone")), F.col("phone")).alias("phone"),
        F.when(non_empty(F.col("company_name")), F.col("company_name")).alias("company_name"),
        "name",
    ).withColumn("accepted", F.col("reason").isNull())
    accepted = sequence_by(
        outcomes.filter("accepted"),
        [F.col("ts").asc(), F.col("request_id").asc()],
        name="seq",
    )
    new_users = accepted.select(
        (F.lit(id_base) + F.col("seq")).cast("long").alias("id"), "name", "email", "phone",
        F.lit("customer").alias("role"), "company_name", F.lit(None).cast("string").alias("vat_number"),
        F.lit(True).alias("is_active"), F.lit(None).cast("timestamp").alias("last_login"),
        F.col("ts").alias("created_at"),
    )
    return outcomes.select("request_id", "accepted", "reason", "email", "phone", "company_name"), new_users


USER_SIGNUP_LOAD_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests WHERE method = 'POST' AND path = '/api/auth/register'),
p AS (
  SELECT request_id, ts, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS parsed,
         CASE WHEN json_valid(body) THEN body->>'$.name' END AS name,
         lower(CASE WHEN json_valid(body) THEN body->>'$.email' END) AS email,
         CASE WHEN json_valid(body) THEN body->>'$.phone' END AS phone,
         CASE WHEN json_valid(body) THEN body->>'$.companyName' END AS company_name
  FROM r
),
v AS (
  SELECT *, parsed AND coalesce(name, '') <> '' AND coalesce(email, '') <> '' AS ok FROM p
),
ranked AS (
  SELECT *, CASE WHEN ok THEN row_number() OVER (PARTITION BY email, ok ORDER BY ts, request_id) END AS rk FROM v
)
SELECT request_id,
       ok AND rk = 1 AND email NOT IN (SELECT email FROM shop_users WHERE email IS NOT NULL) AS accepted,
       CASE WHEN NOT ok THEN 'invalid'
            WHEN rk > 1 OR email IN (SELECT email FROM shop_users WHERE email IS NOT NULL) THEN 'duplicate' END AS reason,
       email, nullif(phone, '') AS phone, nullif(company_name, '') AS company_name
FROM ranked
"""


_LOGIN = T.StructType([T.StructField("email", T.StringType())])


def login_events(requests: DataFrame) -> DataFrame:
    """Successful logins (POST /api/auth/login with status 200) with a parsed email."""
    reqs = route(requests, "POST", path="/api/auth/login").filter(F.col("status_code") == 200)
    email = F.from_json("body", _LOGIN)["email"]
    return reqs.select("ts", email.alias("email")).filter(F.col("email").isNotNull())


def record_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """New last_login of active users matched by lower-cased login email.

    The latest login per email is taken map-side before the join, so a user
    who logs in very often adds one partial row per task. Only users whose
    value changes are returned.
    """
    latest = logins.groupBy(F.lower("email").alias("login_email")).agg(F.max("ts").alias("latest"))
    active = users.filter(F.col("is_active") == F.lit(True)).select("id", "email", "last_login")
    joined = active.join(latest, active["email"] == latest["login_email"], "inner")
    new_value = F.greatest(F.col("last_login"), F.col("latest"))
    return joined.select(F.col("id").alias("user_id"), new_value.alias("new_login"), "last_login").filter(
        F.col("last_login").isNull() | (F.col("new_login") != F.col("last_login"))
    ).select("user_id", F.col("new_login").alias("last_login"))


LOGIN_RECORDING_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM api_requests
           WHERE method = 'POST' AND path = '/api/auth/login' AND status_code = 200),
e AS (SELECT ts, CASE WHEN json_valid(body) THEN body->>'$.email' END AS email FROM r),
l AS (SELECT lower(email) AS email, max(ts) AS latest FROM e WHERE email IS NOT NULL GROUP BY 1),
j AS (SELECT u.id AS user_id, u.last_login, greatest(coalesce(u.last_login, l.latest), l.latest) AS new_login
      FROM shop_users u JOIN l ON u.email = l.email WHERE u.is_active)
SELECT user_id, new_login AT TIME ZONE 'UTC' AS last_login FROM j
WHERE last_login IS NULL OR new_login <> last_login
"""

