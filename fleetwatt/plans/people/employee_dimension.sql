-- uses: employee_contracts
WITH described AS (
    SELECT *, lag(fec_cont) OVER (PARTITION BY cod_empl ORDER BY ind_acti, fec_venc DESC, place) AS previous_hire,
        list_transform([nom_empl || ' ' || ape_empl, trim(nom_carg, ' ')], lambda t:
            array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN regexp_extract_all(t, '\pL+|\PL+')], '')) AS titles,
        list_transform(['AFP', 'ARP', 'CCF', 'EPS'], lambda kind:
            trim(list_max([f.nom_enti FOR f IN funds IF f.tip_enti = kind]), ' ')) AS fund
    FROM employee_contracts
)
SELECT cod_empl, nro_cont, cod_empr AS company, titles[1] AS name, titles[2] AS job, fec_cont AS hired_on,
    fec_venc AS ended_on, trim(nom_mdej, ' ') AS exit_reason, (2024 - year(fec_naci))::INT AS age,
    make_date(2024, month(fec_naci), day(fec_naci)) AS birthday, fund[1] AS afp, fund[2] AS arp, fund[3] AS ccf,
    fund[4] AS eps, if(job IN ('Operador/A De Bus', 'Operador/A Padron'), 'Experto', NULL) AS programme,
    coalesce(previous_hire <> fec_cont, true) AS turnover
FROM described
WHERE coalesce(cod_ccos, 0) NOT IN (2011, 2012)
