-- People with the digest of their passcode.
SELECT person_id, full_name, kind, email, md5(passcode) AS passcode_md5 FROM people
