-- The final worklist equals the batch worklist.
SELECT * FROM @build_worklist@
