WITH checked AS (
    SELECT line_no, string_split(line, ',') AS f, CASE
        WHEN line IS NULL OR len(f) != 43 THEN 'bad_width'
        WHEN list_bool_and([
            regexp_full_match(f[place], '(-?[0-9]+(\.[0-9]+)?)?')
            FOR place IN [2, 4, 5, 7, 18, 19, 20, 26, 32, 38, 40, 41, 42]
        ]) THEN 'ok'
        ELSE 'bad_number' END AS status
    FROM census_lines
)
SELECT line_no, status,
    f[2]::DOUBLE AS age, f[3] AS class_worker, f[4]::DOUBLE AS det_ind_code, f[5]::DOUBLE AS det_occ_code,
    f[6] AS education, f[7]::DOUBLE AS wage_per_hour, f[8] AS hs_college, f[9] AS marital_stat,
    f[10] AS major_ind_code, f[11] AS major_occ_code, f[12] AS race, f[13] AS hisp_origin, f[14] AS sex,
    f[15] AS union_member, f[16] AS unemp_reason, f[17] AS full_or_part_emp, f[18]::DOUBLE AS capital_gains,
    f[19]::DOUBLE AS capital_losses, f[20]::DOUBLE AS stock_dividends, f[21] AS tax_filer_stat,
    f[22] AS region_prev_res, f[23] AS state_prev_res, f[24] AS det_hh_fam_stat, f[25] AS det_hh_summ,
    f[26]::DOUBLE AS instance_weight, f[27] AS mig_chg_msa, f[28] AS mig_chg_reg, f[29] AS mig_move_reg,
    f[30] AS mig_same, f[31] AS mig_prev_sunbelt, f[32]::DOUBLE AS num_emp, f[33] AS fam_under_18,
    f[34] AS country_father, f[35] AS country_mother, f[36] AS country_self, f[37] AS citizenship,
    f[38]::DOUBLE AS own_or_self, f[39] AS vet_question, f[40]::DOUBLE AS vet_benefits, f[41]::DOUBLE AS weeks_worked,
    f[42]::DOUBLE AS year, f[43] AS income_50k
FROM (SELECT line_no, status, CASE WHEN status = 'ok' THEN [nullif(x, '') FOR x IN f] END AS f FROM checked)
