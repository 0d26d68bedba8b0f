WITH w AS (SELECT *, strptime(import_date, '%Y%m%d')::DATE AS idate FROM workplace_returns)
SELECT establishment_id, idate AS import_date, r.code AS role_code,
       TRY_CAST(trim(r.e) AS INTEGER) AS employed, TRY_CAST(trim(r.s) AS INTEGER) AS starters,
       TRY_CAST(trim(r.l) AS INTEGER) AS leavers, TRY_CAST(trim(r.v) AS INTEGER) AS vacancies
FROM w, unnest([
    {'code': 1, 'e': jr01emp, 's': jr01strt, 'l': jr01stop, 'v': jr01vacy},
    {'code': 2, 'e': jr02emp, 's': jr02strt, 'l': jr02stop, 'v': jr02vacy},
    {'code': 7, 'e': jr07emp, 's': jr07strt, 'l': jr07stop, 'v': jr07vacy},
    {'code': 8, 'e': jr08emp, 's': jr08strt, 'l': jr08stop, 'v': jr08vacy},
    {'code': 10, 'e': jr10emp, 's': jr10strt, 'l': jr10stop, 'v': jr10vacy},
    {'code': 22, 'e': jr22emp, 's': jr22strt, 'l': jr22stop, 'v': jr22vacy},
    {'code': 25, 'e': jr25emp, 's': jr25strt, 'l': jr25stop, 'v': jr25vacy},
    {'code': 41, 'e': jr41emp, 's': jr41strt, 'l': jr41stop, 'v': jr41vacy}
]) AS t(r)
