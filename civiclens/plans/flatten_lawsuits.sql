WITH {lawsuit_hits}
SELECT page_id, numero_cnj, classe, assuntos, tribunal, vara, data_ajuizamento, situacao, valor_causa, partes FROM hits
