"""Table operators: functions from DataFrames to DataFrames.

follows     follow-event analytics (degrees, distinct followers, mutual and
            two-hop follows, quality checks, approximate summaries)
graph       adjacency parsing, seeds, multi-source breadth-first partitioning
matrix      sparse matrix product in coordinate form
blocks      products of dense matrices, block by block
clustering  nearest-centre assignment and k-means
summaries   small weighted summaries of points
histories   how degrees and departments stood over time
activity    active accounts over sliding ranges of days, from sketches
relational  grouped mean and the employee/department equi-join
"""
