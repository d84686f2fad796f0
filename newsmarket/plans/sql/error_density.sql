-- error_density: result rows of the job, stated over the raw input tables.
with s as (
  select *, actual - predicted as r,
    case when actual <> 0 then abs((actual - predicted) / actual) * 100 end as pe
  from forecast_runs where predicted is not null
),
st as (select run_id, count(*) as n, stddev_samp(r) as sd, min(r) as lo, max(r) as hi from s group by run_id
       having count(*) >= 2 and stddev_samp(r) > 0),
h as (select *, sd * pow(n, -0.2) as h from st),
g as (select run_id, h, lo - 3 * h as g0, ((hi + 3 * h) - (lo - 3 * h)) / 99 as step, unnest(range(0, 100)) as point from h)
select g.run_id, cast(g.point as int) as point, g.g0 + g.point * g.step as x,
  avg(exp(-0.5 * pow((g.g0 + g.point * g.step - s.r) / g.h, 2))) / (g.h * sqrt(2 * pi())) as density
from g join s on g.run_id = s.run_id group by g.run_id, g.point, g.g0, g.step, g.h
