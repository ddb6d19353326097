SELECT * FROM reports WHERE current_status IN ('RESOLVED', 'VERIFIED', 'CLOSED')
