-- silver_departments: DuckDB statement of the job's result over the raw tables.
SELECT DeptID || '-' || datasource AS Dept_Id, DeptID AS SRC_Dept_Id, Name, datasource, (DeptID IS NULL OR Name IS NULL) AS is_quarantined FROM emr_departments
