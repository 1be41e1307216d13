WITH {gazette_publications}
SELECT data_publicacao, edicao_dou, secao_dou, url_fonte, texto FROM pubs
