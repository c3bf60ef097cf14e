-- A freshly built month dimension already has the published form.
SELECT * FROM dim_date
