"""Reference SQL (DuckDB dialect) stating what the core tables contain.

The tests run each statement over the raw tables, registered as views under
their own names, and compare the result with the Spark job. Timestamps are
returned as UTC wall-clock values; ties are broken the same way as the jobs
break them.
"""

from __future__ import annotations

from chequer import schemas

# Built sessions: one row per key, latest start first, then the latest load.
BUILT_SESSIONS = """
select cast(session_key as integer) as session_key, session_name, session_type,
       timezone('UTC', date_start) as date_start, timezone('UTC', date_end) as date_end,
       cast(year as integer) as year,
       coalesce(circuit_short_name, 'Unknown') as circuit_short_name, country_name,
       coalesce(location, 'Unknown') as location
from (
  select *, row_number() over (
    partition by session_key
    order by date_start desc nulls last, try_cast(_load_id as decimal(24,6)) desc nulls last, session_name asc nulls last,
             session_type asc nulls last, date_end asc nulls last, year asc nulls last,
             circuit_short_name asc nulls last, country_name asc nulls last, location asc nulls last) as rn
  from sessions where session_key is not null
) where rn = 1
"""

# Driver seasons: a record with a team first, then the highest session key.
BUILT_DRIVER_SEASONS = f"""
with s as ({BUILT_SESSIONS}),
e as (
  select cast(d.session_key as integer) as session_key, cast(d.driver_number as integer) as driver_number,
         d.full_name, d.team_name, s.year
  from drivers d join s on cast(d.session_key as integer) = s.session_key
  where d.driver_number is not null
)
select driver_number, year, full_name as driver_name, team_name from (
  select *, row_number() over (
    partition by driver_number, year
    order by (team_name is null) asc, session_key desc nulls last, team_name asc nulls last,
             full_name asc nulls last) as rn
  from e
) where rn = 1 and team_name is not null
"""

# Lap times: windows, event flags, best record, compound and pit time.
BUILT_LAP_TIMES = f"""
with s as ({BUILT_SESSIONS}),
l as (
  select cast(session_key as integer) as sk, cast(driver_number as integer) as dn,
         cast(lap_number as integer) as ln, timezone('UTC', date_start) as ds,
         lap_duration, duration_sector_1, duration_sector_2, duration_sector_3, is_pit_out_lap
  from laps
),
w as (
  select l.*, coalesce(lead(l.ds) over (partition by l.sk, l.dn order by l.ln asc nulls last, l.ds asc nulls last),
                       s.date_end) as we
  from l left join s on l.sk = s.session_key
),
ev as (
  select cast(session_key as integer) as sk, timezone('UTC', date) as t, category
  from race_control where category in ('SafetyCar', 'VSC') and date is not null
),
f as (
  select w.*,
    exists (select 1 from ev where ev.sk = w.sk and ev.category = 'SafetyCar' and ev.t >= w.ds and ev.t < w.we) as sc,
    exists (select 1 from ev where ev.sk = w.sk and ev.category = 'VSC' and ev.t >= w.ds and ev.t < w.we) as vsc
  from w where sk is not null and dn is not null and ln is not null and ln > 0
),
c as (
  select sk, dn, ln, ds, cast(lap_duration as decimal(10,3)) as d,
         cast(duration_sector_1 as decimal(10,3)) as s1, cast(duration_sector_2 as decimal(10,3)) as s2,
         cast(duration_sector_3 as decimal(10,3)) as s3, is_pit_out_lap as p, sc, vsc
  from f
),
flags as (select sk, dn, ln, bool_or(sc) as sc, bool_or(vsc) as vsc from c group by sk, dn, ln),
best as (
  select * from (
    select c.*, row_number() over (partition by sk, dn, ln
      order by d asc nulls last, ds asc nulls last, s1 asc nulls last, s2 asc nulls last,
               s3 asc nulls last, p asc nulls last) as rn
    from c
  ) where rn = 1
),
st as (
  select cast(session_key as integer) as sk, cast(driver_number as integer) as dn, stint_number, lap_start, lap_end,
         case when upper(compound) in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') then upper(compound)
              else 'UNKNOWN' end as comp
  from stints
),
m as (
  select b.sk, b.dn, b.ln, st.stint_number, st.comp,
         rank() over (partition by b.sk, b.dn, b.ln order by st.stint_number desc) as r
  from best b join st on b.sk = st.sk and b.dn = st.dn and b.ln between st.lap_start and st.lap_end
),
cmp as (select sk, dn, ln, max(comp) as comp from m where r = 1 group by sk, dn, ln),
pt as (
  select cast(session_key as integer) as sk, cast(driver_number as integer) as dn,
         cast(lap_number as integer) as ln, min(lane_duration) as pd
  from pit group by 1, 2, 3
)
select b.sk as session_key, b.dn as driver_number, b.ln as lap_number,
       b.d as lap_duration, b.s1 as duration_sector_1, b.s2 as duration_sector_2, b.s3 as duration_sector_3,
       coalesce(cmp.comp, 'UNKNOWN') as compound, coalesce(b.p, false) as is_pit_out_lap,
       cast(pt.pd as decimal(10,3)) as pit_duration,
       coalesce(flags.sc, false) as under_safety_car, coalesce(flags.vsc, false) as under_vsc
from best b
join flags on b.sk = flags.sk and b.dn = flags.dn and b.ln = flags.ln
left join cmp on b.sk = cmp.sk and b.dn = cmp.dn and b.ln = cmp.ln
left join pt on b.sk = pt.sk and b.dn = pt.dn and b.ln = pt.ln
"""


def half_up_thousandths(total: str, n: str) -> str:
    """SQL for an exact half-up mean of a sum of thousandths, as decimal(10,3)."""
    return (
        f"case when {n} > 0 then cast(cast(sign({total}) * ((2 * abs({total}) + {n}) // (2 * {n})) "
        f"as decimal(18,0)) / 1000 as decimal(10,3)) end"
    )


# Season statistics: eleven metrics per resolved driver-year.
BUILT_DRIVER_SEASON_STATS = f"""
with s as ({BUILT_SESSIONS}),
lt as ({BUILT_LAP_TIMES}),
ds as ({BUILT_DRIVER_SEASONS}),
j as (
  select lt.*, s.year, s.session_type = 'Race' as race
  from lt join s on lt.session_key = s.session_key
),
m as (
  select driver_number, year, count(*) as total_laps,
    count(*) filter (where race) as total_race_laps,
    sum(cast(lap_duration * 1000 as bigint)) filter (where race and lap_duration is not null) as dsum,
    count(*) filter (where race and lap_duration is not null) as dn,
    min(lap_duration) filter (where race) as fastest,
    count(*) filter (where race and pit_duration is not null) as stops,
    sum(cast(pit_duration * 1000 as bigint)) filter (where race and pit_duration is not null) as psum,
    count(*) filter (where race and under_safety_car) as sc,
    count(*) filter (where race and under_vsc) as vsc,
    count(*) filter (where race and compound = 'SOFT') as soft,
    count(*) filter (where race and compound = 'MEDIUM') as medium,
    count(*) filter (where race and compound = 'HARD') as hard
  from j group by driver_number, year
)
select ds.driver_number, ds.year, ds.driver_name, ds.team_name,
  cast(coalesce(m.total_laps, 0) as integer) as total_laps,
  cast(coalesce(m.total_race_laps, 0) as integer) as total_race_laps,
  {half_up_thousandths('m.dsum', 'm.dn')} as avg_lap_duration_seconds,
  m.fastest as fastest_lap_seconds,
  cast(coalesce(m.stops, 0) as integer) as total_pit_stops,
  {half_up_thousandths('m.psum', 'm.stops')} as avg_pit_duration_seconds,
  cast(coalesce(m.sc, 0) as integer) as laps_under_safety_car,
  cast(coalesce(m.vsc, 0) as integer) as laps_under_vsc,
  cast(coalesce(m.soft, 0) as integer) as soft_lap_count,
  cast(coalesce(m.medium, 0) as integer) as medium_lap_count,
  cast(coalesce(m.hard, 0) as integer) as hard_lap_count
from ds left join m on ds.driver_number = m.driver_number and ds.year is not distinct from m.year
"""

# Race laps, mean and fastest lap per car number and season.
SEASON_PACE = f"""
with s as ({BUILT_SESSIONS}),
lt as ({BUILT_LAP_TIMES}),
j as (select lt.*, s.year from lt join s on lt.session_key = s.session_key where s.session_type = 'Race'),
m as (
  select driver_number, year, count(*) as race_laps,
    sum(cast(lap_duration * 1000 as bigint)) filter (where lap_duration is not null) as dsum,
    count(lap_duration) as dn, min(lap_duration) as fastest
  from j group by driver_number, year
)
select driver_number, year, cast(race_laps as integer) as race_laps,
  {half_up_thousandths('dsum', 'dn')} as avg_lap_duration_seconds, fastest as fastest_lap_seconds
from m
"""


def _with_built(body: str) -> str:
    return f"""
with s as ({BUILT_SESSIONS}),
lt as ({BUILT_LAP_TIMES}),
ds as ({BUILT_DRIVER_SEASONS}),
st as ({BUILT_DRIVER_SEASON_STATS})
{body}
"""


# Required columns' null counts over the three built tables.
CHECK_NOT_NULL = _with_built("""
select 'sessions' as "table", c as "column", n as rows, nulls, nulls = 0 as passed from (
  select count(*) as n,
    unnest(['session_key','session_name','session_type','date_start','year','circuit_short_name','country_name','location']) as c,
    unnest([count(*) - count(session_key), count(*) - count(session_name), count(*) - count(session_type),
            count(*) - count(date_start), count(*) - count(year), count(*) - count(circuit_short_name),
            count(*) - count(country_name), count(*) - count(location)]) as nulls
  from s)
union all
select 'lap_times', c, n, nulls, nulls = 0 from (
  select count(*) as n,
    unnest(['session_key','driver_number','lap_number','compound','is_pit_out_lap','under_safety_car','under_vsc']) as c,
    unnest([count(*) - count(session_key), count(*) - count(driver_number), count(*) - count(lap_number),
            count(*) - count(compound), count(*) - count(is_pit_out_lap), count(*) - count(under_safety_car),
            count(*) - count(under_vsc)]) as nulls
  from lt)
union all
select 'driver_season_stats', c, n, nulls, nulls = 0 from (
  select count(*) as n,
    unnest(['driver_number','year','driver_name','team_name','total_laps','total_race_laps','total_pit_stops',
            'laps_under_safety_car','laps_under_vsc','soft_lap_count','medium_lap_count','hard_lap_count']) as c,
    unnest([count(*) - count(driver_number), count(*) - count(year), count(*) - count(driver_name),
            count(*) - count(team_name), count(*) - count(total_laps), count(*) - count(total_race_laps),
            count(*) - count(total_pit_stops), count(*) - count(laps_under_safety_car),
            count(*) - count(laps_under_vsc), count(*) - count(soft_lap_count),
            count(*) - count(medium_lap_count), count(*) - count(hard_lap_count)]) as nulls
  from st)
""")

# Key repeats per built table.
CHECK_UNIQUE_KEYS = _with_built("""
select 'sessions' as "table", count(*) filter (where n > 1 and session_key is not null) as duplicate_keys,
       coalesce(sum(n) filter (where n > 1 and session_key is not null), 0) as duplicate_rows
from (select session_key, count(*) as n from s group by session_key)
union all
select 'lap_times', count(*) filter (where n > 1), coalesce(sum(n) filter (where n > 1), 0)
from (select session_key, driver_number, lap_number, count(*) as n from lt group by all)
union all
select 'driver_season_stats', count(*) filter (where n > 1), coalesce(sum(n) filter (where n > 1), 0)
from (select driver_number, year, count(*) as n from st group by all)
""")
CHECK_UNIQUE_KEYS = f"select *, duplicate_keys = 0 as passed from ({CHECK_UNIQUE_KEYS})"

# Values outside the enumerations.
CHECK_ACCEPTED_VALUES = _with_built("""
select 'sessions' as "table", 'session_type' as "column", session_type as value, count(*) as rows
from s where session_type is not null and session_type not in ('Practice', 'Qualifying', 'Race', 'Sprint')
group by session_type
union all
select 'lap_times', 'compound', compound, count(*) from lt
where compound is not null and compound not in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')
group by compound
""")

# Inclusive range rules (upper year bound 2026).
CHECK_RANGES = _with_built("""
select *, violations = 0 as passed from (
  select 'sessions' as "table", 'year' as "column", 2023 as min_allowed, 2026 as max_allowed,
         count(*) filter (where year < 2023 or year > 2026) as violations from s
  union all select 'lap_times', 'lap_number', 1, null, count(*) filter (where lap_number < 1) from lt
  union all select 'driver_season_stats', 'total_laps', 0, null, count(*) filter (where total_laps < 0) from st
  union all select 'driver_season_stats', 'total_race_laps', 0, null, count(*) filter (where total_race_laps < 0) from st
  union all select 'driver_season_stats', 'year', 2023, 2026, count(*) filter (where year < 2023 or year > 2026) from st
)
""")

# Cross-column and positive-when-present rules.
CHECK_ROW_RULES = _with_built("""
select *, violations = 0 as passed from (
  select 'lap_times' as "table", 'lap_duration_positive_when_not_null' as rule,
         count(*) filter (where lap_duration <= 0) as violations from lt
  union all select 'driver_season_stats', 'total_race_laps_lte_total_laps',
         count(*) filter (where total_race_laps > total_laps) from st
  union all select 'driver_season_stats', 'avg_lap_duration_positive_when_not_null',
         count(*) filter (where avg_lap_duration_seconds <= 0) from st
  union all select 'driver_season_stats', 'fastest_lap_positive_when_not_null',
         count(*) filter (where fastest_lap_seconds <= 0) from st
)
""")

# The 23 named contract checks.
VALIDATE_CONTRACTS = _with_built("""
select *, violations = 0 as passed from (
  select 'sessions' as "table", 'session_key_not_null' as "check", 'not_null' as kind, count(*) filter (where session_key is null) as violations from s
  union all select 'sessions', 'date_start_not_null', 'not_null', count(*) filter (where date_start is null) from s
  union all select 'sessions', 'session_key_unique', 'unique', count(*) from (select session_key from s where session_key is not null group by 1 having count(*) > 1)
  union all select 'sessions', 'session_type_accepted_values', 'accepted_values', count(*) filter (where session_type not in ('Practice', 'Qualifying', 'Race', 'Sprint')) from s
  union all select 'sessions', 'year_in_range', 'range', count(*) filter (where year < 2023 or year > 2026) from s
  union all select 'lap_times', 'composite_pk_unique', 'unique', count(*) from (select session_key, driver_number, lap_number from lt group by all having count(*) > 1)
  union all select 'lap_times', 'session_key_not_null', 'not_null', count(*) filter (where session_key is null) from lt
  union all select 'lap_times', 'driver_number_not_null', 'not_null', count(*) filter (where driver_number is null) from lt
  union all select 'lap_times', 'lap_number_not_null', 'not_null', count(*) filter (where lap_number is null) from lt
  union all select 'lap_times', 'compound_accepted_values', 'accepted_values', count(*) filter (where compound not in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET', 'UNKNOWN')) from lt
  union all select 'lap_times', 'lap_number_positive', 'range', count(*) filter (where lap_number < 1) from lt
  union all select 'lap_times', 'lap_duration_positive_when_not_null', 'sql', count(*) filter (where lap_duration <= 0) from lt
  union all select 'driver_season_stats', 'composite_pk_unique', 'unique', count(*) from (select driver_number, year from st group by all having count(*) > 1)
  union all select 'driver_season_stats', 'driver_number_not_null', 'not_null', count(*) filter (where driver_number is null) from st
  union all select 'driver_season_stats', 'year_not_null', 'not_null', count(*) filter (where year is null) from st
  union all select 'driver_season_stats', 'driver_name_not_null', 'not_null', count(*) filter (where driver_name is null) from st
  union all select 'driver_season_stats', 'team_name_not_null', 'not_null', count(*) filter (where team_name is null) from st
  union all select 'driver_season_stats', 'total_laps_non_negative', 'range', count(*) filter (where total_laps < 0) from st
  union all select 'driver_season_stats', 'total_race_laps_non_negative', 'range', count(*) filter (where total_race_laps < 0) from st
  union all select 'driver_season_stats', 'total_race_laps_lte_total_laps', 'sql', count(*) filter (where total_race_laps > total_laps) from st
  union all select 'driver_season_stats', 'avg_lap_duration_positive_when_not_null', 'sql', count(*) filter (where avg_lap_duration_seconds <= 0) from st
  union all select 'driver_season_stats', 'fastest_lap_positive_when_not_null', 'sql', count(*) filter (where fastest_lap_seconds <= 0) from st
  union all select 'driver_season_stats', 'year_in_range', 'range', count(*) filter (where year < 2023 or year > 2026) from st
)
""")

# Orphan lap times per unknown session.
ORPHAN_LAPS = _with_built("""
select session_key, count(*) as laps, count(distinct driver_number) as cars
from lt where session_key not in (select session_key from s) group by session_key
""")

# Laps and cars per compound per known session.
COMPOUND_USAGE_BY_SESSION = _with_built("""
select session_key, compound, count(*) as laps, count(distinct driver_number) as cars
from lt where session_key in (select session_key from s) group by session_key, compound
""")

# Neutralised laps per known session.
NEUTRALISED_LAPS_BY_SESSION = _with_built("""
select session_key, count(*) as laps, count(*) filter (where under_safety_car) as laps_under_safety_car,
  count(*) filter (where under_vsc) as laps_under_vsc,
  count(*) filter (where under_safety_car or under_vsc) as laps_neutralised,
  count(distinct driver_number) filter (where under_safety_car or under_vsc) as cars_affected
from lt where session_key in (select session_key from s) group by session_key
""")

# Fastest positive lap of each known session, ties kept.
FASTEST_LAP_PER_SESSION = _with_built("""
select session_key, driver_number, lap_number, lap_duration, compound from (
  select *, min(lap_duration) over (partition by session_key) as best
  from lt where session_key in (select session_key from s) and lap_duration > 0
) where lap_duration = best
""")

# Pit stops per car and session.
PIT_STOP_SUMMARY = _with_built(f"""
select session_key, driver_number, cast(count(*) as integer) as stops,
  cast(sum(pit_duration) as decimal(12,3)) as total_pit_seconds,
  {half_up_thousandths('sum(cast(pit_duration * 1000 as bigint))', 'count(*)')} as mean_pit_seconds,
  max(pit_duration) as longest_pit_seconds, min(lap_number) as first_stop_lap
from lt where pit_duration is not null group by session_key, driver_number
""")

# Share of race laps with an unknown compound per season.
UNKNOWN_COMPOUND_SHARE = _with_built("""
select s.year, count(*) as race_laps, count(*) filter (where lt.compound = 'UNKNOWN') as unknown_laps,
  (count(*) filter (where lt.compound = 'UNKNOWN'))::double / count(*) as unknown_share
from lt join s on lt.session_key = s.session_key where s.session_type = 'Race' group by s.year
""")

# Season statistics rolled up to team and year.
TEAM_SEASON_STATS = _with_built("""
select year, team_name, cast(count(*) as integer) as drivers, sum(total_laps)::bigint as total_laps,
  sum(total_race_laps)::bigint as total_race_laps, sum(total_pit_stops)::bigint as total_pit_stops,
  sum(laps_under_safety_car)::bigint as laps_under_safety_car, min(fastest_lap_seconds) as fastest_lap_seconds
from st group by year, team_name
""")

# Broken season-statistics invariants.
SEASON_STATS_INVARIANTS = _with_built("""
select driver_number, year, 'fastest_above_mean' as rule, 'error' as severity from st where fastest_lap_seconds > avg_lap_duration_seconds
union all select driver_number, year, 'compounds_exceed_race_laps', 'error' from st where soft_lap_count + medium_lap_count + hard_lap_count > total_race_laps
union all select driver_number, year, 'race_laps_exceed_total', 'error' from st where total_race_laps > total_laps
union all select driver_number, year, 'nonpositive_lap_time', 'error' from st where avg_lap_duration_seconds <= 0 or fastest_lap_seconds <= 0
union all select driver_number, year, 'zero_laps', 'warn' from st where total_laps = 0
""")

# Session type and year derived from name and start.
DERIVED_SESSION_FIELDS = f"""
with s as ({BUILT_SESSIONS}),
d as (
  select *, case
      when lower(trim(session_name)) like 'practice%' then 'Practice'
      when lower(trim(session_name)) = 'qualifying' then 'Qualifying'
      when lower(trim(session_name)) in ('sprint', 'sprint shootout', 'sprint qualifying') then 'Sprint'
      when lower(trim(session_name)) = 'race' then 'Race' end as derived_type,
    cast(year(date_start) as integer) as derived_year
  from s
)
select session_key, session_name, session_type, derived_type, year, derived_year,
  case when derived_type is not null then session_type is null or session_type <> derived_type end as type_differs,
  case when derived_year is not null then year is null or year <> derived_year end as year_differs
from d
"""

# Sessions held back for their type.
SESSION_QUARANTINE = f"""
with s as ({BUILT_SESSIONS})
select session_key, session_name, session_type,
  case when session_type is null then 'missing_type' else 'unknown_type' end as reason
from s where session_type is null or session_type not in ('Practice', 'Qualifying', 'Race', 'Sprint')
"""

# Car numbers with two or more names over the seasons.
DRIVER_NUMBER_REASSIGNMENTS = f"""
with ds as ({BUILT_DRIVER_SEASONS}),
n as (select driver_number, count(distinct lower(trim(driver_name))) as names from ds group by 1)
select ds.driver_number, ds.year, ds.driver_name, cast(n.names as integer) as names
from ds join n on ds.driver_number = n.driver_number where n.names >= 2
"""

# Raw compound labels and their mapping.
UNMAPPED_COMPOUNDS = """
select compound as raw_compound,
  case when upper(compound) in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') then upper(compound) else 'UNKNOWN' end as mapped,
  coalesce(compound = case when upper(compound) in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') then upper(compound) else 'UNKNOWN' end, false) as exact,
  count(*) as stints
from stints group by compound
"""

# Race-control messages the exact-match flags miss or misfile.
EVENT_CATEGORY_ISSUES = """
select category, issue, count(*) as rows from (
  select category, case
    when category not in ('SafetyCar', 'VSC') and upper(replace(category, ' ', '')) in ('SAFETYCAR', 'VSC') then 'variant'
    when category = 'SafetyCar' and contains(upper(message), 'VIRTUAL SAFETY CAR') then 'vsc_as_safetycar' end as issue
  from race_control where category is not null
) where issue is not null group by category, issue
"""

# Raw laps whose sectors do not add up (tolerance 0.005 s).
SECTOR_SUM_MISMATCH = """
select session_key, driver_number, lap_number, lap_duration,
  duration_sector_1 + duration_sector_2 + duration_sector_3 as sector_sum,
  duration_sector_1 + duration_sector_2 + duration_sector_3 - lap_duration as difference
from laps
where lap_duration is not null and duration_sector_1 is not null and duration_sector_2 is not null
  and duration_sector_3 is not null
  and abs(duration_sector_1 + duration_sector_2 + duration_sector_3 - lap_duration) > 0.005
"""

# Lap numbers missing below each car's highest lap.
LAP_NUMBER_GAPS = """
with l as (
  select distinct session_key, driver_number, lap_number from laps
  where session_key is not null and driver_number is not null and lap_number > 0
),
m as (select session_key, driver_number, max(lap_number) as mx from l group by 1, 2),
g as (select session_key, driver_number, unnest(range(1, mx)) as lap_number from m)
select g.* from g anti join l using (session_key, driver_number, lap_number)
"""

# Pit keys with no lap record.
PIT_WITHOUT_LAP = """
with p as (
  select session_key, driver_number, lap_number, count(*) as pit_rows from pit
  where session_key is not null and driver_number is not null and lap_number is not null group by all
),
last as (select session_key, driver_number, max(lap_number) as last_lap from laps group by 1, 2)
select p.session_key, p.driver_number, p.lap_number, p.pit_rows, last.last_lap
from p left join last on p.session_key = last.session_key and p.driver_number = last.driver_number
where not exists (select 1 from laps l where l.session_key = p.session_key and l.driver_number = p.driver_number
                  and l.lap_number = p.lap_number)
"""

# Driver entries of known sessions without laps.
DRIVERS_WITHOUT_LAPS = f"""
with s as ({BUILT_SESSIONS})
select session_key, driver_number, count(*) as entries from drivers d
where session_key is not null and driver_number is not null
  and cast(session_key as integer) in (select session_key from s)
  and not exists (select 1 from laps l where l.session_key = d.session_key and l.driver_number = d.driver_number
                  and l.lap_number > 0)
group by session_key, driver_number
"""

# Raw rows naming an unknown session.
ORPHAN_FEED_ROWS = f"""
with s as ({BUILT_SESSIONS}),
r as (
  select 'drivers' as t, session_key from drivers
  union all select 'laps', session_key from laps
  union all select 'stints', session_key from stints
  union all select 'pit', session_key from pit
  union all select 'race_control', session_key from race_control
)
select t as "table", session_key, count(*) as rows from r
where session_key is not null and session_key not in (select session_key from s) group by t, session_key
"""

# Rows and sessions per raw table and load marker.
LOAD_AUDIT = """
select 'sessions' as "table", _load_id as load_id, count(*) as rows, count(distinct session_key) as sessions from sessions group by 2
union all select 'drivers', _load_id, count(*), count(distinct session_key) from drivers group by 2
union all select 'laps', _load_id, count(*), count(distinct session_key) from laps group by 2
union all select 'stints', _load_id, count(*), count(distinct session_key) from stints group by 2
union all select 'pit', _load_id, count(*), count(distinct session_key) from pit group by 2
union all select 'race_control', _load_id, count(*), count(distinct session_key) from race_control group by 2
"""

# Lap windows of every raw lap row.
LAP_WINDOWS = f"""
with s as ({BUILT_SESSIONS})
select l.session_key, l.driver_number, l.lap_number, timezone('UTC', l.date_start) as date_start,
  coalesce(timezone('UTC', lead(l.date_start) over (partition by l.session_key, l.driver_number
           order by l.lap_number asc nulls last, l.date_start asc nulls last)), s.date_end) as window_end
from laps l left join s on cast(l.session_key as integer) = s.session_key
"""

# Safety-car and VSC flags per valid raw lap key.
LAP_EVENT_FLAGS = f"""
with w as ({LAP_WINDOWS}),
ev as (select session_key, timezone('UTC', date) as t, category from race_control
       where category in ('SafetyCar', 'VSC') and date is not null)
select session_key, driver_number, lap_number, bool_or(sc) as under_safety_car, bool_or(vsc) as under_vsc from (
  select w.*,
    exists (select 1 from ev where ev.session_key = w.session_key and ev.category = 'SafetyCar' and ev.t >= w.date_start and ev.t < w.window_end) as sc,
    exists (select 1 from ev where ev.session_key = w.session_key and ev.category = 'VSC' and ev.t >= w.date_start and ev.t < w.window_end) as vsc
  from w where session_key is not null and driver_number is not null and lap_number is not null and lap_number > 0
) group by all
"""

# Stint lookup per valid raw lap key.
LAP_COMPOUNDS = """
with k as (
  select distinct session_key, driver_number, lap_number from laps
  where session_key is not null and driver_number is not null and lap_number is not null and lap_number > 0
),
m as (
  select k.*, st.stint_number,
    case when upper(st.compound) in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') then upper(st.compound)
         else 'UNKNOWN' end as comp
  from k join stints st on k.session_key = st.session_key and k.driver_number = st.driver_number
   and k.lap_number between st.lap_start and st.lap_end
),
best as (
  select session_key, driver_number, lap_number, max(stint_number) as stint_number, count(distinct stint_number) as n
  from m group by all
),
comp as (
  select m.session_key, m.driver_number, m.lap_number, max(m.comp) as comp from m join best using (session_key, driver_number, lap_number)
  where m.stint_number = best.stint_number group by all
)
select k.session_key, k.driver_number, k.lap_number, best.stint_number, coalesce(comp.comp, 'UNKNOWN') as compound,
  cast(coalesce(best.n, 0) as integer) as matching_stints
from k left join best using (session_key, driver_number, lap_number)
left join comp using (session_key, driver_number, lap_number)
"""

# Overlapping stint pairs of one car.
OVERLAPPING_STINTS = """
with s as (select distinct * from stints where lap_start is not null and lap_end is not null and lap_start <= lap_end)
select a.session_key, a.driver_number, a.stint_number as stint_a, b.stint_number as stint_b,
  least(a.lap_end, b.lap_end) - greatest(a.lap_start, b.lap_start) + 1 as shared_laps
from s a join s b on a.session_key = b.session_key and a.driver_number = b.driver_number
  and a.stint_number < b.stint_number and a.lap_start <= b.lap_end and b.lap_start <= a.lap_end
"""

# Sorted distinct session keys in batches of 25.
KEY_RANGE_BATCHES = """
select cast(b as integer) as batch, min(session_key) as min_key, max(session_key) as max_key, cast(count(*) as integer) as n_keys
from (select session_key, (row_number() over (order by session_key) - 1) // 25 as b
      from (select distinct session_key from sessions where session_key is not null))
group by b
"""

# Best order line per key: latest ship date, then highest price.
KEEP_BEST_LINEITEM = """
select l_orderkey, l_linenumber, l_shipdate, l_extendedprice, l_quantity, copies from (
  select *, count(*) over (partition by l_orderkey, l_linenumber) as copies,
    row_number() over (partition by l_orderkey, l_linenumber
      order by l_shipdate desc nulls last, l_extendedprice desc nulls last, l_quantity asc nulls last) as rn
  from lineitem
) where rn = 1
"""

# Each event lasts until the same user's next event.
EVENT_INTERVALS = """
select event_id, user_id, ts, lead(ts) over (partition by user_id order by ts asc nulls last, event_id asc nulls last) as next_ts
from events
"""

# Strict season statistics: only positive durations in mean and fastest lap.
STRICT_SEASON_STATS = BUILT_DRIVER_SEASON_STATS.replace(
    "filter (where race and lap_duration is not null) as dsum",
    "filter (where race and lap_duration > 0) as dsum",
).replace(
    "count(*) filter (where race and lap_duration is not null) as dn",
    "count(*) filter (where race and lap_duration > 0) as dn",
).replace(
    "min(lap_duration) filter (where race) as fastest",
    "min(lap_duration) filter (where race and lap_duration > 0) as fastest",
)

# Clean race-lap pace by season, compound and tyre age.
TYRE_AGE_PACE = f"""
with s as ({BUILT_SESSIONS}),
lt as ({BUILT_LAP_TIMES}),
clean as (
  select lt.*, s.year from lt join s on lt.session_key = s.session_key
  where s.session_type = 'Race' and not lt.is_pit_out_lap and lt.pit_duration is null
    and not lt.under_safety_car and not lt.under_vsc and lt.lap_duration > 0
),
m as (
  select c.year, c.compound, c.driver_number, c.session_key, c.lap_number, c.lap_duration,
    max({{'n': x.stint_number, 'lo': x.lap_start, 'hi': x.lap_end, 'known': x.tyre_age_at_start is not null,
         'a': x.tyre_age_at_start}}) as best
  from clean c join stints x on cast(x.session_key as integer) = c.session_key
    and cast(x.driver_number as integer) = c.driver_number and c.lap_number between x.lap_start and x.lap_end
  group by all
)
select year, compound, best.a + (lap_number - best.lo) as tyre_age, count(*) as laps,
  count(distinct driver_number) as cars,
  {half_up_thousandths('sum(cast(lap_duration * 1000 as bigint))', 'count(*)')} as mean_lap_seconds
from m where best.a + (lap_number - best.lo) is not null
group by all
"""

# Latest load marker per raw table against the sessions table's.
LOAD_CONSISTENCY = """
with t as (
  select 'sessions' as tbl, _load_id from sessions
  union all select 'drivers', _load_id from drivers
  union all select 'laps', _load_id from laps
  union all select 'stints', _load_id from stints
  union all select 'pit', _load_id from pit
  union all select 'race_control', _load_id from race_control
),
per as (
  select tbl, arg_max(_load_id, try_cast(_load_id as decimal(24,6))) as latest_load, count(distinct _load_id) as loads
  from t where _load_id is not null group by tbl
),
r as (select *, (select latest_load from per where tbl = 'sessions') as sessions_latest from per)
select tbl as "table", latest_load, loads, sessions_latest,
  try_cast(latest_load as decimal(24,6)) = try_cast(sessions_latest as decimal(24,6)) as matches_sessions
from r
"""


def _duplicate_keys_part(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
  select '{table}' as "table", (select count(*) from {table}) as rows,
    count(*) filter (where n > 1) as duplicate_keys,
    coalesce(sum(n) filter (where n > 1), 0) as rows_in_duplicates,
    (select count(*) from {table}) - (select count(*) from (select distinct * from {table})) as exact_repeats
  from (select {k}, count(*) as n from {table} group by {k})"""


# Key repeats and exact repeats per raw table.
DUPLICATE_RAW_KEYS = "\nunion all".join(_duplicate_keys_part(t, k) for t, k in schemas.RAW_KEYS.items())


def _null_profile_part(table: str, ddl: str) -> str:
    parts = []
    for name, typ in schemas.field_types(ddl):
        blanks = f"count(*) filter (where regexp_matches({name}, '^\\s*$'))" if typ == "string" else "null"
        parts.append(
            f"select '{table}' as \"table\", '{name}' as \"column\", count(*) as rows, "
            f"count(*) - count({name}) as nulls, cast({blanks} as bigint) as blanks from {table}"
        )
    return "\nunion all ".join(parts)


# Nulls and blank strings per column of every raw table.
RAW_NULL_PROFILE = "\nunion all ".join(
    _null_profile_part(t, ddl)
    for t, ddl in (
        ("sessions", schemas.RAW_SESSIONS), ("drivers", schemas.RAW_DRIVERS), ("laps", schemas.RAW_LAPS),
        ("stints", schemas.RAW_STINTS), ("pit", schemas.RAW_PIT), ("race_control", schemas.RAW_RACE_CONTROL),
        ("api_responses", schemas.RAW_API_RESPONSES),
    )
)

# Team changes within a driver's season.
MID_SEASON_TEAM_CHANGES = f"""
with s as ({BUILT_SESSIONS}),
r as (
  select cast(d.driver_number as integer) as driver_number, s.year, s.session_key, s.date_start, trim(d.team_name) as team
  from drivers d join s on cast(d.session_key as integer) = s.session_key
  where d.driver_number is not null and d.team_name is not null and s.date_start is not null and s.year is not null
),
w as (select *, lag(team) over (partition by driver_number, year order by date_start, session_key, team) as from_team from r)
select driver_number, year, session_key, from_team, team as to_team from w
where from_team is not null and from_team <> team
"""

# Driver-years with laps but no identity, and identities without a name.
DRIVER_YEAR_QUARANTINE = f"""
with s as ({BUILT_SESSIONS}),
lt as ({BUILT_LAP_TIMES}),
ds as ({BUILT_DRIVER_SEASONS}),
wl as (select lt.driver_number, s.year, count(*) as laps from lt join s on lt.session_key = s.session_key group by all),
ent as (
  select cast(d.driver_number as integer) as driver_number, s.year, count(*) filter (where d.team_name is not null) as teams
  from drivers d join s on cast(d.session_key as integer) = s.session_key where d.driver_number is not null group by all
)
select wl.driver_number, wl.year, case when ent.driver_number is null then 'no_record' else 'no_team' end as reason, wl.laps
from wl left join ent on wl.driver_number = ent.driver_number and wl.year is not distinct from ent.year
where not exists (select 1 from ds where ds.driver_number = wl.driver_number and ds.year is not distinct from wl.year)
union all
select ds.driver_number, ds.year, 'no_name', coalesce(wl.laps, 0)
from ds left join wl on ds.driver_number = wl.driver_number and ds.year is not distinct from wl.year
where ds.driver_name is null
"""

# Least-squares degradation per stint row over its clean laps.
STINT_DEGRADATION = f"""
with s as ({BUILT_SESSIONS}),
lt as ({BUILT_LAP_TIMES}),
st as (select distinct session_key, driver_number, stint_number, lap_start, lap_end, compound
       from stints where lap_start is not null and lap_end is not null and lap_start <= lap_end),
j as (
  select st.session_key, st.driver_number, st.stint_number, st.lap_start, st.lap_end, st.compound,
    cast(lt.lap_number as double) as x, cast(lt.lap_duration as double) as y
  from st join lt on lt.session_key = st.session_key and lt.driver_number = st.driver_number
   and lt.lap_number between st.lap_start and st.lap_end
  where not lt.is_pit_out_lap and lt.pit_duration is null and not lt.under_safety_car and not lt.under_vsc
    and lt.lap_duration > 0
)
select session_key, driver_number, stint_number, lap_start, lap_end,
  case when upper(compound) in ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') then upper(compound) else 'UNKNOWN' end as compound,
  cast(count(*) as integer) as laps, avg(y) as mean_lap, covar_pop(x, y) / var_pop(x) as slope
from j group by session_key, driver_number, stint_number, lap_start, lap_end, compound having count(*) >= 3
"""

# Status-200 responses whose body is not a JSON array.
MALFORMED_RESPONSES = """
select response_id, endpoint, min_key, max_key, attempt,
  case when body is null then 'no_body' when not json_valid(body) then 'not_json' else 'not_array' end as reason
from api_responses
where status = 200 and (body is null or not json_valid(body) or json_type(body) <> 'ARRAY')
"""

# Outcome of each logged key-range fetch under the retry rules.
RANGE_FETCH_OUTCOMES = """
with a as (
  select *, row_number() over (partition by endpoint, min_key, max_key order by attempt asc nulls last, response_id) as pos
  from api_responses where endpoint in ('/v1/laps', '/v1/pit', '/v1/stints', '/v1/race_control')
),
d as (
  select *,
    case when json_valid(body) and json_type(body) = 'ARRAY' then json_array_length(body) end as n,
    try_cast(retry_after as double) as ra
  from a where pos <= 5
),
s as (
  select *,
    case
      when status is null then null
      when status = 429 then case when retry_after is not null and ra is null then 'failed' end
      when status = 404 then 'empty'
      when status = 200 then case when n is null then 'failed' when n = 0 then 'empty' else 'rows' end
      else 'failed' end as decision,
    case
      when status is null then pow(2, attempt)
      when status = 429 and retry_after is null then pow(2, attempt)
      when status = 429 and ra is not null then ra
      else 0 end as wait
  from d
),
r as (
  select endpoint, min_key, max_key, min(pos) filter (where decision is not null) as dpos, count(*) as npos
  from s group by endpoint, min_key, max_key
)
select r.endpoint, r.min_key, r.max_key, coalesce(x.decision, 'failed') as outcome, x.response_id as decided_by,
  cast(coalesce(r.dpos, r.npos) as integer) as attempts,
  cast((select coalesce(sum(w.wait), 0) from s w where w.endpoint = r.endpoint and w.min_key = r.min_key
        and w.max_key = r.max_key and w.pos < coalesce(r.dpos, 6)) as double) as wait_seconds,
  cast(case when x.decision = 'rows' then x.n when x.decision = 'empty' then 0 end as integer) as records
from r left join s x on x.endpoint = r.endpoint and x.min_key = r.min_key and x.max_key = r.max_key and x.pos = r.dpos
"""
