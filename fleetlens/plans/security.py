"""Security audits over principals (logins, users, roles) and permission grants.

Principals with a null ``database_name`` are server level (logins and server
roles); the others belong to one database. Users reach roles through their
``member_of`` list of role names, matched by exact name inside the same
server and database. Security ids are binary and compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import binary_hex, fold, quote_name, without_accents
from fleetlens.operators.graph import reachability
from fleetlens.operators.relational import distinct_by
from fleetlens.plans.traces import STATEMENT_CLASSES
from fleetlens.sources.tables import read_table

DB = ["server_name", "database_name"]
GRANT_COLUMNS = ["class_desc", "object_schema", "object_name", "column_name", "permission_name",
                 "state_desc"]
ALL_USERS = "{All Users}"


def server_logins(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_name").isNull() & (F.col("type") != "R"))


def database_users(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_name").isNotNull() & (F.col("type") != "R"))


def database_roles(principals: DataFrame) -> DataFrame:
    return principals.where(F.col("database_name").isNotNull() & (F.col("type") == "R"))


def login_inventory(principals: DataFrame) -> DataFrame:
    """Server logins that are Windows users, Windows groups or SQL logins."""
    x = principals.where(F.col("database_name").isNull() & F.col("type").isin("U", "S", "G"))
    return x.select("server_name", "name", "type", "type_desc", "is_disabled") \
            .orderBy("server_name", "name")


LOGIN_INVENTORY_SQL = """
SELECT server_name, name, type, type_desc, is_disabled FROM principals
WHERE database_name IS NULL AND type IN ('U', 'S', 'G') ORDER BY server_name, name
"""


def login_activity(principals: DataFrame, trace: DataFrame) -> DataFrame:
    """Sign-ins, statements and last use of every server login, used or not; failed logins don't count.

    Traces write login names in varying case, with or without accents. Events are first counted per
    name as written, so names are compared once each and a busy login is one row before the join.
    """
    logins = principals.where(F.col("database_name").isNull() & F.col("type").isin("S", "U", "G")).select(
        "server_name", "principal_id", "name", "type", "is_disabled", without_accents(F.lower("name")).alias("__key"))
    events = distinct_by(trace.where((F.col("event_class") != 20) & F.col("login_name").isNotNull()),
                         ["server_name", "event_sequence"], columns=["login_name", "event_class", "start_time"])
    per_name = events.groupBy("server_name", "login_name").agg(
        F.count_if(F.col("event_class") == 14).alias("i"),
        F.count_if(F.col("event_class").isin(STATEMENT_CLASSES)).alias("s"), F.max("start_time").alias("t"))
    used = per_name.groupBy("server_name", without_accents(F.lower("login_name")).alias("__key")).agg(
        F.sum("i").alias("i"), F.sum("s").alias("s"), F.max("t").alias("last_seen"))
    return logins.join(used, ["server_name", "__key"], "left").select(
        "server_name", "principal_id", "name", "type", "is_disabled", F.coalesce("i", F.lit(0)).alias("sign_ins"),
        F.coalesce("s", F.lit(0)).alias("statements"), "last_seen")


LOGIN_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (server_name, event_sequence) * FROM trace_events WHERE event_class <> 20)
SELECT p.server_name, principal_id, name, type, is_disabled, count(*) FILTER (WHERE event_class = 14) AS sign_ins,
       count(*) FILTER (WHERE event_class IN (10, 12, 41)) AS statements, max(start_time) AS last_seen
FROM principals p LEFT JOIN e ON e.server_name = p.server_name
     AND strip_accents(lower(e.login_name)) = strip_accents(lower(p.name))
WHERE p.database_name IS NULL AND type IN ('S', 'U', 'G') GROUP BY ALL
"""


def union_distinct(principals: DataFrame) -> DataFrame:
    """Server logins, database users and database roles as one set of (server, name, type)."""
    cols = ["server_name", "name", "type"]
    return (server_logins(principals).select(*cols)
            .union(database_users(principals).select(*cols))
            .union(database_roles(principals).select(*cols))
            .distinct())


UNION_DISTINCT_SQL = """
SELECT server_name, name, type FROM principals WHERE database_name IS NULL AND type <> 'R'
UNION
SELECT server_name, name, type FROM principals WHERE database_name IS NOT NULL AND type <> 'R'
UNION
SELECT server_name, name, type FROM principals WHERE database_name IS NOT NULL AND type = 'R'
"""


def _memberships(principals: DataFrame) -> DataFrame:
    """(server, database, user, role name) for every role named in a user's member_of."""
    return database_users(principals).select(
        *DB, F.col("name").alias("user_name"), F.col("type_desc").alias("user_type"),
        F.explode("member_of").alias("role_name"))


def _role_ids(principals: DataFrame) -> DataFrame:
    return database_roles(principals).select(*DB, F.col("name").alias("role_name"),
                                             F.col("principal_id").alias("grantee_principal_id"))


def permission_audit(principals: DataFrame, grants: DataFrame) -> DataFrame:
    """Direct grants to users, grants through one level of roles, and grants to public."""
    users = database_users(principals).select(
        *DB, F.col("principal_id").alias("grantee_principal_id"),
        F.col("name").alias("user_name"), F.col("type_desc").alias("user_type"))
    direct = grants.join(users, [*DB, "grantee_principal_id"]) \
        .select(*DB, "user_name", "user_type", F.lit(None).cast("string").alias("role_name"),
                *GRANT_COLUMNS)
    via = (_memberships(principals).join(_role_ids(principals), [*DB, "role_name"])
           .join(grants, [*DB, "grantee_principal_id"])
           .select(*DB, "user_name", "user_type", "role_name", *GRANT_COLUMNS))
    public = grants.where((F.col("grantee_principal_id") == 0)
                          & (F.col("object_is_ms_shipped") == 0)) \
        .select(*DB, F.lit(ALL_USERS).alias("user_name"), F.lit("ROLE").alias("user_type"),
                F.lit("public").alias("role_name"), *GRANT_COLUMNS)
    return direct.unionByName(via).unionByName(public).distinct()


PERMISSION_AUDIT_SQL = """
WITH u AS (SELECT * FROM principals WHERE database_name IS NOT NULL AND type <> 'R'),
r AS (SELECT * FROM principals WHERE database_name IS NOT NULL AND type = 'R'),
m AS (SELECT server_name, database_name, name AS user_name, type_desc AS user_type,
             unnest(member_of) AS role_name FROM u)
SELECT g.server_name, g.database_name, u.name AS user_name, u.type_desc AS user_type,
       CAST(NULL AS VARCHAR) AS role_name, g.class_desc, g.object_schema, g.object_name,
       g.column_name, g.permission_name, g.state_desc
FROM permission_grants g JOIN u ON u.server_name = g.server_name
  AND u.database_name = g.database_name AND u.principal_id = g.grantee_principal_id
UNION
SELECT g.server_name, g.database_name, m.user_name, m.user_type, m.role_name, g.class_desc,
       g.object_schema, g.object_name, g.column_name, g.permission_name, g.state_desc
FROM m JOIN r ON r.server_name = m.server_name AND r.database_name = m.database_name AND r.name = m.role_name
JOIN permission_grants g ON g.server_name = r.server_name AND g.database_name = r.database_name
  AND g.grantee_principal_id = r.principal_id
UNION
SELECT server_name, database_name, '{All Users}', 'ROLE', 'public', class_desc, object_schema,
       object_name, column_name, permission_name, state_desc
FROM permission_grants WHERE grantee_principal_id = 0 AND object_is_ms_shipped = 0
"""


def effective_permissions(principals: DataFrame, grants: DataFrame) -> DataFrame:
    """Per user, securable and permission: DENY if any source denies, else GRANT."""
    users = database_users(principals).select(*DB, F.col("name").alias("user_name"),
                                              F.col("principal_id").alias("grantee_principal_id"))
    via = _memberships(principals).join(_role_ids(principals), [*DB, "role_name"]) \
        .select(*DB, "user_name", "grantee_principal_id")
    public = users.select(*DB, "user_name", F.lit(0).alias("grantee_principal_id"))
    sources = users.unionByName(via).unionByName(public)
    g = grants.select(*DB, "grantee_principal_id", "class_desc", "major_id", "minor_id",
                      "permission_name", "state_desc")
    rows = sources.join(g, [*DB, "grantee_principal_id"])
    return rows.groupBy(*DB, "user_name", "class_desc", "major_id", "minor_id",
                        "permission_name").agg(
        F.when(F.bool_or(F.col("state_desc") == "DENY"), "DENY").otherwise("GRANT").alias("verdict"),
        F.count(F.lit(1)).alias("sources"))


EFFECTIVE_PERMISSIONS_SQL = """
WITH u AS (SELECT server_name, database_name, name AS user_name, principal_id, member_of FROM principals
           WHERE database_name IS NOT NULL AND type <> 'R'),
r AS (SELECT server_name, database_name, name AS role_name, principal_id FROM principals
      WHERE database_name IS NOT NULL AND type = 'R'),
src AS (
  SELECT server_name, database_name, user_name, principal_id AS pid FROM u
  UNION ALL
  SELECT m.server_name, m.database_name, m.user_name, r.principal_id
  FROM (SELECT server_name, database_name, user_name, unnest(member_of) AS role_name FROM u) m
  JOIN r USING (server_name, database_name, role_name)
  UNION ALL
  SELECT server_name, database_name, user_name, 0 FROM u)
SELECT s.server_name, s.database_name, s.user_name, g.class_desc, g.major_id, g.minor_id,
       g.permission_name, CASE WHEN bool_or(g.state_desc = 'DENY') THEN 'DENY' ELSE 'GRANT' END AS verdict,
       count(*) AS sources
FROM src s JOIN permission_grants g ON g.server_name = s.server_name
  AND g.database_name = s.database_name AND g.grantee_principal_id = s.pid
GROUP BY ALL
"""


def role_closure(principals: DataFrame) -> DataFrame:
    """Every role each database principal belongs to, directly or through other roles."""
    edges = principals.where(F.col("database_name").isNotNull()).select(
        *DB, F.col("name").alias("principal_name"), F.explode("member_of").alias("role_name"))
    closure = reachability(edges, DB, "principal_name", "role_name")
    return closure.select(*DB, "principal_name", "role_name", F.col("depth").cast("int"))


ROLE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT server_name, database_name, name AS src, unnest(member_of) AS dst
                     FROM principals WHERE database_name IS NOT NULL),
walk(server_name, database_name, src, dst, depth) AS (
  SELECT server_name, database_name, src, dst, 1 FROM e
  UNION
  SELECT w.server_name, w.database_name, w.src, e.dst, w.depth + 1
  FROM walk w JOIN e ON e.server_name = w.server_name AND e.database_name = w.database_name AND e.src = w.dst
  WHERE w.depth < (SELECT count(DISTINCT dst) FROM e))
SELECT server_name, database_name, src AS principal_name, dst AS role_name, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY ALL
"""


def orphaned_users(principals: DataFrame) -> DataFrame:
    """Database users whose security id matches no login on their server."""
    users = principals.where(F.col("database_name").isNotNull() & F.col("type").isin("S", "U", "G")
                             & (F.col("principal_id") > 4) & F.col("sid").isNotNull())
    logins = server_logins(principals).where(F.col("sid").isNotNull()).select("server_name", "sid")
    o = users.join(logins, ["server_name", "sid"], "left_anti")
    return o.select("server_name", "database_name", F.col("name").alias("user_name"), "type_desc",
                    binary_hex("sid").alias("sid_hex"))


ORPHANED_USERS_SQL = """
SELECT u.server_name, u.database_name, u.name AS user_name, u.type_desc, '0x' || hex(u.sid) AS sid_hex
FROM principals u
WHERE u.database_name IS NOT NULL AND u.type IN ('S', 'U', 'G') AND u.principal_id > 4
  AND u.sid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM principals l WHERE l.database_name IS NULL AND l.type <> 'R'
                  AND l.server_name = u.server_name AND l.sid = u.sid)
"""


def orphan_remap(principals: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """For each orphaned user, the login to remap it to and the command that does it."""
    spark = principals.sparkSession
    orphans = orphaned_users(principals)
    pairs = list((mapping or {}).items())
    mp = spark.createDataFrame(pairs, "user_name string, mapped string") if pairs else \
        spark.createDataFrame([], "user_name string, mapped string")
    logins = server_logins(principals).select("server_name", F.col("name").alias("login"),
                                              F.col("sid").alias("login_sid"))
    by_fold = logins.groupBy("server_name", fold("login").alias("__k")).agg(
        F.min_by(F.struct("login", "login_sid"), "login").alias("l"))
    o = orphans.join(F.broadcast(mp), "user_name", "left") \
               .withColumn("__k", fold("user_name"))
    o = o.join(by_fold, ["server_name", "__k"], "left")
    mapped_sid = logins.groupBy("server_name", F.col("login").alias("mapped")).agg(
        F.min("login_sid").alias("mapped_sid"))
    o = o.join(mapped_sid, ["server_name", "mapped"], "left")
    login_name = F.when(F.col("mapped").isNotNull(), F.col("mapped")).otherwise(F.col("l.login"))
    sid = F.when(F.col("mapped").isNotNull(), F.col("mapped_sid")).otherwise(F.col("l.login_sid"))
    cmd = F.concat(F.lit("ALTER USER "), quote_name("user_name"), F.lit(" WITH LOGIN = "),
                   quote_name(login_name))
    return o.select("server_name", "database_name", "user_name", login_name.alias("login_name"),
                    binary_hex(sid).alias("new_sid_hex"),
                    F.when(login_name.isNull(), None).otherwise(cmd).alias("command"))


ORPHAN_REMAP_SQL = """
WITH o AS (""" + ORPHANED_USERS_SQL + """),
l AS (SELECT server_name, lower(rtrim(name)) AS k, min(name) AS login_name FROM principals
      WHERE database_name IS NULL AND type <> 'R' GROUP BY ALL),
ls AS (SELECT server_name, name, sid FROM principals WHERE database_name IS NULL AND type <> 'R')
SELECT o.server_name, o.database_name, o.user_name, l.login_name,
       CASE WHEN ls.sid IS NULL THEN NULL ELSE '0x' || hex(ls.sid) END AS new_sid_hex,
       CASE WHEN l.login_name IS NULL THEN NULL ELSE
         'ALTER USER [' || replace(o.user_name, ']', ']]') || '] WITH LOGIN = [' || replace(l.login_name, ']', ']]') || ']' END AS command
FROM o LEFT JOIN l ON l.server_name = o.server_name AND l.k = lower(rtrim(o.user_name))
LEFT JOIN ls ON ls.server_name = l.server_name AND ls.name = l.login_name
"""


def login_manifest(principals: DataFrame, name: str | None = None) -> DataFrame:
    """Per server login, the statements that recreate it elsewhere (no password hashes)."""
    x = principals.where(F.col("database_name").isNull() & F.col("type").isin("S", "U", "G"))
    x = x.where(F.col("name") == name) if name is not None else x.where(F.col("name") != "sa")
    n = quote_name("name")
    d = quote_name(F.coalesce(F.col("default_database_name"), F.lit("master")))

    def onoff(c):
        return F.when(F.col(c) == 1, "ON").otherwise("OFF")

    windows = F.concat(F.lit("CREATE LOGIN "), n, F.lit(" FROM WINDOWS WITH DEFAULT_DATABASE = "), d)
    sql = F.concat(F.lit("CREATE LOGIN "), n, F.lit(" WITH PASSWORD = <omitted>, SID = "),
                   binary_hex("sid"), F.lit(", DEFAULT_DATABASE = "), d,
                   F.lit(", CHECK_POLICY = "), onoff("is_policy_checked"),
                   F.lit(", CHECK_EXPIRATION = "), onoff("is_expiration_checked"))
    create = F.when(F.col("type").isin("U", "G"), windows).otherwise(sql)
    access = (F.when(F.col("deny_login") == 1, F.concat(F.lit("DENY CONNECT SQL TO "), n))
               .when(F.col("has_access") == 0, F.concat(F.lit("REVOKE CONNECT SQL TO "), n)))
    disable = F.when(F.col("is_disabled") == 1, F.concat(F.lit("ALTER LOGIN "), n, F.lit(" DISABLE")))
    return x.select("server_name", F.col("name").alias("login_name"), create.alias("create_text"),
                    access.alias("access_text"), disable.alias("disable_text"))


LOGIN_MANIFEST_SQL = """
SELECT server_name, name AS login_name,
  CASE WHEN type IN ('U', 'G') THEN 'CREATE LOGIN [' || replace(name, ']', ']]') || '] FROM WINDOWS WITH DEFAULT_DATABASE = ['
         || replace(coalesce(default_database_name, 'master'), ']', ']]') || ']'
       ELSE 'CREATE LOGIN [' || replace(name, ']', ']]') || '] WITH PASSWORD = <omitted>, SID = 0x' || hex(sid)
         || ', DEFAULT_DATABASE = [' || replace(coalesce(default_database_name, 'master'), ']', ']]')
         || '], CHECK_POLICY = ' || CASE WHEN is_policy_checked = 1 THEN 'ON' ELSE 'OFF' END
         || ', CHECK_EXPIRATION = ' || CASE WHEN is_expiration_checked = 1 THEN 'ON' ELSE 'OFF' END END AS create_text,
  CASE WHEN deny_login = 1 THEN 'DENY CONNECT SQL TO [' || replace(name, ']', ']]') || ']'
       WHEN has_access = 0 THEN 'REVOKE CONNECT SQL TO [' || replace(name, ']', ']]') || ']' END AS access_text,
  CASE WHEN is_disabled = 1 THEN 'ALTER LOGIN [' || replace(name, ']', ']]') || '] DISABLE' END AS disable_text
FROM principals WHERE database_name IS NULL AND type IN ('S', 'U', 'G') AND name <> 'sa'
"""


def sid_hex_listing(principals: DataFrame) -> DataFrame:
    """Every principal's binary security id as 0x-prefixed upper-case hex, with its length."""
    return principals.select("server_name", "database_name", "principal_id", "name",
                             binary_hex("sid").alias("sid_hex"),
                             F.octet_length("sid").cast("int").alias("sid_bytes"))


SID_HEX_LISTING_SQL = """
SELECT server_name, database_name, principal_id, name,
       CASE WHEN sid IS NULL THEN NULL ELSE '0x' || hex(sid) END AS sid_hex,
       CAST(octet_length(sid) AS INTEGER) AS sid_bytes
FROM principals
"""


# --------------------------------------------------------------------------- jobs over a folder

def _p(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "principals")


def _g(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "permission_grants")


def run_login_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return login_inventory(_p(spark, folder))


def run_login_activity(spark: SparkSession, folder: str) -> DataFrame:
    return login_activity(read_table(spark, folder, "principals"), read_table(spark, folder, "trace_events"))


def run_union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return union_distinct(_p(spark, folder))


def run_permission_audit(spark: SparkSession, folder: str) -> DataFrame:
    return permission_audit(_p(spark, folder), _g(spark, folder))


def run_effective_permissions(spark: SparkSession, folder: str) -> DataFrame:
    return effective_permissions(_p(spark, folder), _g(spark, folder))


def run_role_closure(spark: SparkSession, folder: str) -> DataFrame:
    return role_closure(_p(spark, folder))


def run_orphaned_users(spark: SparkSession, folder: str) -> DataFrame:
    return orphaned_users(_p(spark, folder))


def run_orphan_remap(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_remap(_p(spark, folder))


def run_login_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return login_manifest(_p(spark, folder))


def run_sid_hex_listing(spark: SparkSession, folder: str) -> DataFrame:
    return sid_hex_listing(_p(spark, folder))
