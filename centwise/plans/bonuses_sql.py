"""DuckDB reference SQL for the bonus queries, computed in integer cents."""

from centwise.plans.allocation_sql import (
    build_allocation_subquery,
    to_cents,
    cents_to_money,
    rounded_divide,
)

_CENT_BONUSES = f"""(
    SELECT *, {rounded_divide(f"{to_cents('yearly_gross_pay')} * {to_cents('rate')}", "10000")} AS exact
    FROM (
        SELECT e.*, r.dept IS NULL OR r.dept = 'default' AS used_default,
               coalesce(r.rate, (SELECT rate FROM bonus_rates WHERE dept = 'default'), 1.25) AS rate
        FROM employees e LEFT JOIN bonus_rates r ON r.dept = e.dept
    )
)"""
_BOTH_BONUSES = f"""(
    SELECT *,
           CAST('1' || repeat('0', greatest(length(abs(exact)::VARCHAR) - 2, 0)) AS HUGEINT)
               AS step,
           abs(exact) // step AS lead_digits,
           2 * (abs(exact) % step) + lead_digits % 2 > step AS goes_up,
           sign(exact) * (lead_digits + goes_up::INT) * step AS coarse
    FROM {_CENT_BONUSES}
)"""


def _cents_to_amount(n_cents: str) -> str:
    return f"CAST({cents_to_money(n_cents)} AS DECIMAL(16,2))"


def _normalize_name(name: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({name}, ' '), '{letters.upper()}', '{letters}')"


ROUND_FIGURE_BONUSES = f"""
SELECT employee_no, name, {_cents_to_amount("coarse")} AS bonus
FROM {_BOTH_BONUSES} WHERE name IS NOT NULL AND yearly_gross_pay IS NOT NULL
"""

CENT_BONUSES = f"""
SELECT employee_no, name, dept, rate, used_default, {_cents_to_amount("exact")} AS bonus FROM {_CENT_BONUSES}
"""

COST_BY_DEPT = f"""
SELECT dept, rate, count(*) AS n_employees, sum(yearly_gross_pay) AS total_pay,
       {cents_to_money("sum(exact)")} AS cent_bonuses, {cents_to_money("sum(coarse)")} AS coarse_bonuses,
       {cents_to_money("sum(coarse - exact)")} AS difference
FROM {_BOTH_BONUSES} WHERE yearly_gross_pay IS NOT NULL GROUP BY dept, rate
"""

UNLISTED_DEPTS = f"""
SELECT dept, count(*) AS n_employees, sum(yearly_gross_pay) AS total_pay,
       (SELECT min(r.dept) FROM bonus_rates r WHERE {_normalize_name("r.dept")} = {_normalize_name("e.dept")})
           AS likely_dept
FROM employees e ANTI JOIN bonus_rates USING (dept) GROUP BY dept
"""

_POOL_MEMBERS = f"""
SELECT employee_no, dept, rate, yearly_gross_pay AS weight,
       dense_rank() OVER (ORDER BY dept) AS group_no
FROM {_CENT_BONUSES} WHERE yearly_gross_pay > 0
"""
_POOL = rounded_divide(f"sum({to_cents('weight')}) * {to_cents('max(rate)')}", "10000")
POOL_BONUSES = f"""
WITH members AS ({_POOL_MEMBERS}), pools AS (
    SELECT group_no, {cents_to_money(_POOL)} AS total_value FROM members GROUP BY group_no
)
SELECT employee_no, dept, total_value AS pool, {cents_to_money("amount")} AS bonus
FROM {build_allocation_subquery("members", "pools", "employee_no")}
"""

LARGEST_BONUSES = f"""
SELECT dept,
       CAST(row_number() OVER (PARTITION BY dept ORDER BY abs(exact) DESC, employee_no) AS INT)
           AS position,
       employee_no, name, {_cents_to_amount("exact")} AS bonus
FROM {_CENT_BONUSES} WHERE exact IS NOT NULL QUALIFY position <= 10
"""

INSTALMENTS = f"""
WITH quarters AS (
    SELECT employee_no, exact, {rounded_divide("exact", "4")} AS part,
           unnest([1, 2, 3, 4]) AS instalment_no
    FROM {_CENT_BONUSES} WHERE exact <> 0
)
SELECT employee_no, instalment_no,
       {_cents_to_amount("if(instalment_no = 1, exact - 3 * part, part)")} AS amount
FROM quarters
"""

MONTHLY_ACCRUALS = f"""
WITH months AS (
    SELECT employee_no, exact, unnest(range(1, 13))::INT AS month
    FROM {_CENT_BONUSES} WHERE exact <> 0
)
SELECT employee_no, month, {_cents_to_amount(rounded_divide("exact * month", "12"))} AS accrued FROM months
"""
