WITH {include:_classifier_rows}
SELECT c.*, l.label FROM crows c JOIN labels l USING (nivel_risco)
