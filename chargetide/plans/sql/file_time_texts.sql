-- uses: session_file_members
SELECT began AS text FROM session_file_members
UNION ALL
SELECT ended FROM session_file_members
