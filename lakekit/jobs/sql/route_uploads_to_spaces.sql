SELECT * FROM @routed_uploads
