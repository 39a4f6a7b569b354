"""The weekly refresh on tiny export files: two weeks, and a rerun of a finished week."""

import os
import tempfile
from repopulse.sources.tables import VersionedTable

# Made-up weekly export files for three repositories.
FILES = {
    "raw_repositories_20240101.csv": "full_name,owner_login,archived,stargazers_count,forks_count,watchers_count,open_issues_count,has_wiki,has_pages,default_branch,created_at,updated_at\n"
    "a/x,a,false,5,1,5,0,true,false,main,2023-01-01T00:00:00,2024-01-01T00:00:00\n"
    "a/y,a,false,3,0,3,1,false,false,main,2023-02-01T00:00:00,2024-01-01T00:00:00\n",
    "raw_repositories_20240108.csv": "full_name,owner_login,archived,stargazers_count,forks_count,watchers_count,open_issues_count,has_wiki,has_pages,default_branch,created_at,updated_at\n"
    "a/x,a,false,6,1,6,0,true,false,main,2023-01-01T00:00:00,2024-01-05T00:00:00\n"
    "b/z,b,false,1,0,1,0,false,true,main,2023-03-01T00:00:00,2024-01-06T00:00:00\n",
    "raw_commits_20240101.csv": "sha,repo_full_name,author_login,committer_login,author_date,committer_date,message\n"
    "s1,a/x,ann,ann,2024-01-01T09:00:00,2024-01-01T09:00:00,\"fix: one\"\n"
    "s2,a/y,bob,bob,2024-01-02T10:00:00,2024-01-02T10:00:00,\"feat: two\nbody\"\n",
    "raw_commits_20240108.csv": "sha,repo_full_name,author_login,committer_login,author_date,committer_date,message\n"
    "s2,a/y,bob,bob,2024-01-02T10:00:00,2024-01-02T10:00:00,\"feat: two\nbody\"\n"
    "s3,b/z,cat,cat,2024-01-07T11:00:00,2024-01-07T11:00:00,docs\n",
    "raw_pull_requests_20240101.csv": "repo_full_name,pr_number,user_login,draft,created_at,updated_at,closed_at,merged_at\n"
    "a/x,1,ann,false,2024-01-01T10:00:00,2024-01-01T10:00:00,,\n",
    "raw_pull_requests_20240108.csv": "repo_full_name,pr_number,user_login,draft,created_at,updated_at,closed_at,merged_at\n"
    "a/x,1,ann,false,2024-01-01T10:00:00,2024-01-03T10:00:00,2024-01-03T10:00:00,2024-01-03T10:00:00\n",
    "raw_issues_20240101.csv": "repo_full_name,issue_number,title,state,labels,comments,is_pull_request,created_at,updated_at,closed_at\n"
    "a/x,2,Crash,open,\"[\"\"bug\"\"]\",0,false,2024-01-01T08:00:00,2024-01-01T08:00:00,\n",
    "raw_issues_20240108.csv": "repo_full_name,issue_number,title,state,labels,comments,is_pull_request,created_at,updated_at,closed_at\n"
    "a/x,2,Crash,closed,\"[\"\"bug\"\"]\",1,false,2024-01-01T08:00:00,2024-01-04T08:00:00,2024-01-04T08:00:00\n",
}


def _drop(folder, week):
    for name, text in FILES.items():
        if name.endswith(f"{week}.csv"):
            with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
                fh.write(text)


def test_counts_taken_on_writing(spark):
    folder = tempfile.mkdtemp(prefix="watched-")
    table = VersionedTable(spark, folder, {"no name": "name IS NULL", "old": "age > 90"})
    rows = spark.createDataFrame([("a", 95), (None, 91), (None, 3)], "name string, age int")
    assert table.commit(rows.limit(0), "replace").counts == {"no name": 0, "old": 0}
    assert table.commit(rows.repartition(3), "append").counts == {"no name": 2, "old": 2}
    assert table.commit(rows.where("age < 90"), "append").counts == {"no name": 3, "old": 2}
    assert VersionedTable(spark, folder).head().counts == {"no name": 3, "old": 2}
