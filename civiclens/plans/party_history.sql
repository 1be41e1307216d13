-- Party membership periods per official.
WITH {party_terms}
SELECT source, legislator_id, partido_sigla, data_filiacao, data_desfiliacao FROM terms
