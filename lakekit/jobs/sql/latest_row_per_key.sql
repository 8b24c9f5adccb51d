SELECT * EXCLUDE (address, tags) FROM @current_contacts
